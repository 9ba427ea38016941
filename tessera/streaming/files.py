"""Files of one format streamed from a folder into a table that grows with their columns.

The stream lists the folder and hands each micro-batch the paths that it has not committed yet.
The files are then read by Spark's reader for their format, columns bound by name, and appended.
Reader options come in three layers: those for every format, those of the format, and the
caller's, each winning over the ones before.

A table is a folder with ``rows``, one folder per micro-batch, and ``columns``, a version of the
column list for each micro-batch that brought new ones.  The list is what a later run and every
read start from, so no file is opened to find the schema again.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

BASE_OPTIONS = {"multiLine": "true", "mode": "PERMISSIVE"}
FORMAT_OPTIONS = {
    # An unquoted empty field is NULL and a quoted one an empty text; the null value only has to
    # be a text that no field holds, here a code point that Unicode reserves for internal use.
    "csv": {"header": "true", "sep": ",", "quote": '"', "nullValue": "\ufdd0", "emptyValue": "",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"},
    "json": {"multiLine": "false", "primitivesAsString": "true"},
    "parquet": {"mergeSchema": "true"},
}
FILES_PER_BATCH = 100
# Jobs that look up the headers of CSV files at the same time.
HEADER_JOBS = 8


def reader_options(file_format: str, options: Mapping[str, str] | None = None) -> dict[str, str]:
    """The options a format is read with; names differ in letters' case only count as one.

    CSV quotes are escaped by doubling, whatever the quote, unless the caller says otherwise.
    """
    if file_format not in FORMAT_OPTIONS:
        raise ValueError(f"file format {file_format!r} is none of {', '.join(FORMAT_OPTIONS)}")
    merged: dict[str, tuple[str, str]] = {}
    for layer in (BASE_OPTIONS, FORMAT_OPTIONS[file_format], options or {}):
        merged |= {name.lower(): (name, value) for name, value in layer.items()}
    if file_format == "csv":
        merged.setdefault("escape", ("escape", merged["quote"][1]))
    return dict(merged.values())


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def read_files(spark: SparkSession, paths: list[str], file_format: str,
               options: Mapping[str, str] | None = None) -> DataFrame:
    """The rows of some files, with every column that any of them has; other files read it as NULL."""
    reading = reader_options(file_format, options)
    if file_format != "csv":
        return spark.read.format(file_format).options(**reading).load(paths)
    if reading["header"].lower() != "true":
        return spark.read.options(**reading).csv(paths)

    # Spark binds CSV columns by position, so only files with equal headers are read together.
    def header(path: str) -> tuple[str, ...]:
        return tuple(spark.read.options(**reading).csv(path).columns)

    alike = defaultdict(list)
    with ThreadPoolExecutor(HEADER_JOBS) as jobs:
        for path, names in zip(paths, jobs.map(header, paths)):
            alike[names].append(path)
    return _union([
        spark.read.schema(StructType([StructField(n, StringType()) for n in names])).options(**reading).csv(group)
        for names, group in alike.items() if names] or [spark.createDataFrame([], StructType([]))])


def streamed_columns(spark: SparkSession, table: str) -> tuple[int, StructType]:
    """The newest version of a table's column list, and that list; (-1, no columns) before the first."""
    try:
        newest = spark.read.parquet(f"{table}/columns").orderBy(F.desc("version")).first()
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        newest = None
    return (-1, StructType([])) if newest is None else (newest["version"], StructType.fromJson(json.loads(newest["schema"])))


def streamed_rows(spark: SparkSession, table: str) -> DataFrame:
    """All rows that streams have appended to ``table``; columns that came later are NULL in older rows."""
    _, schema = streamed_columns(spark, table)
    if not schema.fields:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(f"{table}/rows")


def _append(rows: DataFrame, table: str, batch: str) -> None:
    """Write one micro-batch under its own name, so that its replay replaces it, after noting new columns."""
    spark = rows.sparkSession
    version, schema = streamed_columns(spark, table)
    known = {f.name.lower() for f in schema.fields}
    added = [StructField(f.name, f.dataType) for f in rows.schema.fields if f.name.lower() not in known]
    if added:
        schema = StructType([*schema.fields, *added])
        (spark.createDataFrame([(schema.json(),)], "schema string").coalesce(1)
         .write.mode("overwrite").parquet(f"{table}/columns/version={version + 1}"))
    present = {c.lower() for c in rows.columns}
    rows.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields if f.name.lower() in present]) \
        .write.mode("overwrite").parquet(f"{table}/rows/{batch}")


def stream_files(spark: SparkSession, folder: str, file_format: str, table: str, checkpoint: str,
                 options: Mapping[str, str] | None = None, name: str = "files",
                 files_per_batch: int = FILES_PER_BATCH) -> None:
    """Append every file waiting in ``folder`` to ``table``, then stop.

    ``checkpoint`` is the folder that remembers the files already taken; a run without new ones
    adds nothing, and a run after a stop takes up the micro-batch that was not finished.
    Streams that share a table need different names.  A column keeps the type it first came with.
    """
    if not checkpoint or not checkpoint.strip():
        raise ValueError("a file stream needs a checkpoint location, or it would load its files again")
    reader_options(file_format, options)

    def load(files: DataFrame, epoch: int) -> None:
        paths = [row["path"] for row in files.collect()]  # at most files_per_batch
        if paths:
            _append(read_files(spark, paths, file_format, options), table, f"stream={name}/epoch={epoch}")

    # Only the path is asked for, so the listing source opens no file.
    waiting = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("recursiveFileLookup", "true").option("maxFilesPerTrigger", files_per_batch)
        .load(folder).select("path"))
    query = (waiting.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
