"""Incremental reads driven by load batches and a control table of watermarks.

Bronze tables are append-only and every row carries the ``batch_id`` of
its load.  The control table records, per qualified table name, the last
batch a downstream job has processed.  Only the single values these
decisions need (a watermark, a newest batch) are brought to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.schemas import BATCH_COLUMN, BRONZE_SCHEMA, PRODUCTION_CATALOG

NEVER_PROCESSED = -1


def latest_batch(df: DataFrame, batch: str = BATCH_COLUMN) -> int | None:
    """The newest batch of a table, or None when it is empty."""
    return df.agg(F.max(batch)).first()[0]


def watermark(
    control: DataFrame,
    table: str,
    catalog: str = PRODUCTION_CATALOG,
    schema: str = BRONZE_SCHEMA,
) -> int:
    """Last processed batch of ``catalog.schema.table``; -1 when it has no row."""
    row = (
        control.where(
            (F.col("catalog_name") == catalog)
            & (F.col("schema_name") == schema)
            & (F.col("table_name") == table)
        )
        .agg(F.max("last_processed_ver_num"))
        .first()
    )
    return NEVER_PROCESSED if row[0] is None else int(row[0])


def batch_range(df: DataFrame, start: int, end: int, batch: str = BATCH_COLUMN) -> DataFrame:
    """Rows of batches ``start`` through ``end`` inclusive; prunes batch partitions."""
    return df.where(F.col(batch).between(start, end))


def resolve_range(
    start: str | int | None, end: str | int | None, last_processed: int, newest: int | None
) -> tuple[int, int, bool]:
    """Inclusive batch bounds and whether the run is a backfill.

    A blank start means the batch after the watermark, a blank end the newest
    batch.  Only an explicit start makes a backfill, which must leave the
    watermark alone.  A given bound that puts the start after the end is an
    error.  An end beyond the newest batch is cut to it, so that a watermark
    never passes batches that are still to come.
    """
    def blank(v: str | int | None) -> bool:
        return v is None or (isinstance(v, str) and not v.strip())

    backfill = not blank(start)
    lo = int(str(start).strip()) if backfill else last_processed + 1
    if blank(end):
        hi = newest if newest is not None else last_processed
    else:
        hi = int(str(end).strip())
    if lo > hi and (backfill or not blank(end)):
        raise ValueError(f"batch range start {lo} is after end {hi}")
    if newest is not None:
        hi = min(hi, newest)
    return lo, hi, backfill


def advance_watermarks(control: DataFrame, processed: dict[str, int],
                       catalog: str = PRODUCTION_CATALOG, schema: str = BRONZE_SCHEMA) -> DataFrame:
    """The control table with the given tables' watermarks replaced or inserted.

    Rows are keyed by catalog, schema and table name together, so rows of
    other catalogs or tables keep their values.
    """
    spark = control.sparkSession
    updates = spark.createDataFrame(
        [(catalog, schema, t, int(v)) for t, v in processed.items()],
        "catalog_name string, schema_name string, table_name string, last_processed_ver_num int",
    )
    keys = ["catalog_name", "schema_name", "table_name"]
    kept = control.dropDuplicates(keys).join(updates.select(*keys), keys, "left_anti")
    return kept.unionByName(updates)
