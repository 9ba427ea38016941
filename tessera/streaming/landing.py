"""Landing folders loaded into bronze as file streams.

Structured Streaming's file source lists the landing folder and hands each
micro-batch the files it has not yet committed, with their bytes
(``binaryFile`` format).  Each micro-batch is loaded like a batch load: new
files by lineage, one load batch, new columns added, rejected records kept
apart.  The stream's checkpoint and the lineage check together make a rerun
with no new files append nothing and a restart after a stop load each file
exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.cleanse import Clock
from tessera.plans import ingest
from tessera.plans.warehouse import Warehouse
from tessera.schemas import LANDING_FOLDERS


# Columns of Spark's binaryFile source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def _as_listing(files: DataFrame) -> DataFrame:
    return files.select(
        F.regexp_replace("path", "^file:", "").alias("path"),
        F.col("modificationTime").alias("modification_time"),
        "length",
        "content",
    )


def stream_landing_to_bronze(
    spark: SparkSession,
    wh: Warehouse,
    table: str,
    folder: str,
    checkpoint: str,
    max_files_per_trigger: int = 100,
    clock: Clock = None,
) -> None:
    """Load every file waiting below ``folder`` into bronze ``table``, then stop.

    Only files with the table's extension are read (``.json`` for orders,
    ``.csv`` for products, ``.xlsx`` for customers).
    """
    extension = LANDING_FOLDERS[table][1]
    files = (
        spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", f"*{extension}")
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .load(folder)
    )
    query = (
        files.writeStream
        .foreachBatch(lambda df, _: ingest.load_files(wh, table, _as_listing(df), clock))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"landing stream for {table} failed: {error}")
