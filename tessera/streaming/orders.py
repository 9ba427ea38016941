"""Silver orders maintained continuously from bronze orders as a file stream.

Bronze orders is an append-only folder of Parquet files, read with
Structured Streaming's file source.  Each micro-batch goes through the same
steps as the batch job (type, flag, enrich, keep one line per order) and is
upserted with the same rule: a stored row survives only when it comes from
a newer batch, or the same batch with a lower row ID.  That rule makes the
final table independent of how rows are split into micro-batches, and it
makes a replayed micro-batch change nothing.

Progress is kept in the stream's checkpoint folder, so a restarted stream
continues with the files it has not yet committed.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tessera.operators import quality
from tessera.operators.cleanse import Clock
from tessera.plans import jobs
from tessera.plans.warehouse import Warehouse
from tessera.schemas import QUARANTINE_COLUMNS

STREAM_QUARANTINE_TABLE = "silver/orders_quarantine_stream"
# Files in a micro-batch.  Each one joins the dimensions and rewrites the partitions it touches,
# so a backlog of many files should not be split into many micro-batches.
FILES_PER_BATCH = 1000


def process_micro_batch(wh: Warehouse, rows: DataFrame, stream: str, epoch: int,
                        clock: Clock = None) -> None:
    """Apply one micro-batch of bronze order rows to silver orders.

    Quarantine rows are written under the stream's name and the micro-batch's
    epoch, so a replay of the epoch replaces them instead of adding copies.
    """
    flagged = jobs.flagged_lines(rows, clock)
    quarantined = quality.quarantine_rows(flagged).select(*QUARANTINE_COLUMNS)
    target = wh.path(*STREAM_QUARANTINE_TABLE.split("/"), f"stream={stream}", f"epoch={epoch}")
    quarantined.write.mode("overwrite").parquet(target)
    computed = jobs.order_rows_for_batches(flagged, jobs.silver_products(wh), jobs.silver_customers(wh))
    computed = computed.checkpoint(eager=True)
    if computed.isEmpty():
        return
    quality.require_not_null(computed, ["order_id", "category", "sub_category",
                                        "customer_name", "country"], "silver orders")
    jobs.upsert_orders(wh, computed)


def stream_orders_to_silver(
    spark: SparkSession,
    wh: Warehouse,
    source: str,
    checkpoint: str,
    max_files_per_trigger: int = FILES_PER_BATCH,
    clock: Clock = None,
    file_pattern: str | None = None,
) -> None:
    """Run the stream over every bronze file available now, then stop.

    ``source`` is a folder of bronze order files, optionally narrowed to the
    files whose names match ``file_pattern``; the dimensions must already be
    built in ``wh``.  The stream is named after its checkpoint folder.
    """
    name = os.path.basename(checkpoint.rstrip("/"))
    if not _has_progress(spark, checkpoint) and _has_quarantine(wh, name):
        raise ValueError(
            f"checkpoint {checkpoint} is new but stream {name!r} already wrote quarantine rows; "
            "its epochs would overwrite them, so give the stream a new checkpoint folder name")
    reader = spark.read
    stream = spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
        stream = stream.option("pathGlobFilter", file_pattern)
    stream = stream.schema(reader.parquet(source).schema).parquet(source)
    query = (
        stream.writeStream
        .foreachBatch(lambda df, epoch: process_micro_batch(wh, df, name, epoch, clock))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"order stream failed: {error}")


def _has_progress(spark: SparkSession, checkpoint: str) -> bool:
    """Whether the stream checkpoint has committed any micro-batch."""
    try:
        return spark.read.text(f"{checkpoint.rstrip('/')}/commits").limit(1).count() > 0
    except AnalysisException:
        return False


def _has_quarantine(wh: Warehouse, stream: str) -> bool:
    return wh._read(wh.path(*STREAM_QUARANTINE_TABLE.split("/"), f"stream={stream}")) is not None


def stream_quarantine(wh: Warehouse) -> DataFrame:
    """Quarantine rows written by the order streams, over all epochs."""
    df = wh._read(wh.path(*STREAM_QUARANTINE_TABLE.split("/")))
    if df is None:
        return wh.spark.createDataFrame([], jobs.QUARANTINE_SCHEMA)
    return df.select(*QUARANTINE_COLUMNS)
