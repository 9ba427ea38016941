"""Where the jobs keep their tables: bronze, silver, gold and the control table.

All tables are plain Parquet folders below one root on shared storage.

* Bronze tables are the delivered tables plus the batches appended by the
  ingestion jobs, one ``batch_id=N`` folder per load.  A load ends by recording
  its files; a batch without that record is not read, and the next load replaces it.
  A load also records the columns it adds to its table, so that no read has to
  find them again in the footers of all files.
* Silver dimensions are partitioned by a hash bucket of their key, silver
  orders by ``year_month`` and then a hash bucket of the order ID,
  quarantine by ``batch_id`` and gold by ``order_year``.  An upsert rewrites only the partitions it touches with
  dynamic partition overwrite; other partitions keep their files.
* The control table of watermarks and the log of silver-order changes are
  small append-only histories: each write adds a new ``version=N`` folder.

New partition contents are computed from the old ones, so they are first
materialised with ``checkpoint()`` into the cluster's checkpoint folder.
That cuts the lineage before any file of the table is replaced, and it lets
a job survive the loss of executors without recomputing from the start.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tessera.operators.incremental import NEVER_PROCESSED
from tessera.schemas import BRONZE_SCHEMA, CONTROL_COLUMNS, PRODUCTION_CATALOG, bronze_ddl
from tessera.session import checkpoint_root

# Hash buckets of dimension keys, and of order IDs within a month of silver
# orders.  An upsert rewrites only the buckets it touches, so larger tables
# want more buckets; the count is fixed when a table is first written.
CONTROL_SCHEMA = ("catalog_name string, schema_name string, table_name string, "
                  "last_processed_ver_num int")

COLUMN_SCHEMA = "position int, field string"
# Stands for the load batch of the files that delivered tables came from.
DELIVERED = -1

DEFAULT_KEY_BUCKETS = 16
DEFAULT_ORDER_BUCKETS = 8


@dataclass
class Warehouse:
    """The tables of one deployment, rooted at ``root``.

    ``seed_dir`` holds the delivered bronze tables and the initial control
    table (``{name}.parquet``); the jobs never modify it.  With
    ``seed_control`` off, the warehouse starts with no watermarks.  Tables in
    ``owned`` are not taken from there; the warehouse holds all their rows.
    """

    spark: SparkSession
    root: str
    seed_dir: str | None = None
    key_buckets: int = DEFAULT_KEY_BUCKETS
    order_buckets: int = DEFAULT_ORDER_BUCKETS
    seed_control: bool = True
    owned: tuple[str, ...] = ()
    _control_rows: list | None = field(default=None, init=False, repr=False)
    _control_version: int | None = field(default=None, init=False, repr=False)

    # ----------------------------------------------------------- helpers

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    def _read(self, path: str, schema: StructType | None = None,
              merge_schema: bool = False) -> DataFrame | None:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        if merge_schema:
            reader = reader.option("mergeSchema", "true")
        try:
            return reader.parquet(path)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return None
            raise

    def _seed(self, name: str) -> DataFrame | None:
        return None if self.seed_dir is None or name in self.owned else self._read(f"{self.seed_dir.rstrip('/')}/{name}.parquet")

    # ------------------------------------------------------------ bronze

    def bronze(self, table: str) -> DataFrame:
        """The delivered rows of a bronze table plus every batch whose load was completed.

        Columns added by later loads read as NULL for older rows.
        """
        appended = self.appended_bronze(table)
        if appended is not None:
            appended = appended.where(F.col("batch_id") <= self.newest_load(table))
        parts = [df for df in (self._seed(table), appended) if df is not None]
        if not parts:
            return self.spark.createDataFrame([], bronze_ddl(table))
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)

    def appended_bronze(self, table: str) -> DataFrame | None:
        """Every batch written to a bronze table, also that of a load not completed; None before the first."""
        columns = self._recorded_columns(table)
        df = self._read(self.path("bronze", table), schema=columns, merge_schema=columns is None)
        if df is None:
            return None
        return df.withColumn("batch_id", F.col("batch_id").cast("long"))

    def _recorded_columns(self, table: str) -> StructType | None:
        """The columns that the loads of a bronze table brought, oldest first; None without a record."""
        record = self._read(self.path("columns", table))
        if record is None:
            return None
        rows = record.orderBy("batch_id", "position").collect()
        return StructType([StructField.fromJson(json.loads(r["field"])) for r in rows])

    def _record_columns(self, table: str, rows: DataFrame, batch_id: int) -> None:
        """Add the columns of ``rows`` that the record lacks to it.

        The first record also takes those of loads that were written without one.
        """
        known = self._recorded_columns(table)
        stored = self.appended_bronze(table) if known is None else None
        earlier = [] if stored is None else stored.drop("batch_id").schema.fields
        names = set() if known is None else set(known.fieldNames())
        new = {f.name: f.json() for f in [*rows.drop("batch_id").schema.fields, *earlier] if f.name not in names}
        if new:
            record = list(enumerate(new.values()))
            (self.spark.createDataFrame(record, COLUMN_SCHEMA).coalesce(1).write.mode("append")
             .parquet(self.path("columns", table, f"batch_id={batch_id}")))

    def append_bronze(self, table: str, rows: DataFrame, batch_id: int) -> None:
        """Write one load batch; a rerun of the same batch replaces it instead of adding."""
        self._record_columns(table, rows, batch_id)
        (rows.drop("batch_id").hint("rebalance").write.mode("overwrite")
         .parquet(self.path("bronze", table, f"batch_id={batch_id}")))

    def adopt_bronze(self, table: str, rows: DataFrame) -> None:
        """Make ``rows`` the loads of a bronze table that has none yet, one folder per batch."""
        self._record_columns(table, rows, DELIVERED)
        rows.hint("rebalance", "batch_id").write.partitionBy("batch_id").parquet(self.path("bronze", table))
        files = rows.select("file_path", "file_modification_time", "batch_id").distinct()
        files.hint("rebalance", "batch_id").write.partitionBy("batch_id").parquet(self.path("loaded", table))

    def keep_bronze(self, table: str, keep: Column, batches: list[int]) -> None:
        """Rewrite the loads ``batches`` of a bronze table without the rows for which ``keep`` is not true."""
        loads = self.appended_bronze(table)
        if loads is None:
            raise ValueError(f"{table} has no loads of its own; delivered tables are never changed")
        rows = loads.where(F.col("batch_id").isin(batches)).where(keep)
        self.replace_partitions(f"bronze/{table}", rows, "batch_id", batches)

    def rewrite_bronze(self, table: str, rows: DataFrame, batches: list[int]) -> None:
        """Make ``rows`` the loads ``batches`` of a bronze table, which gets the columns it lacks from them."""
        self._record_columns(table, rows, self.newest_load(table))
        self.replace_partitions(f"bronze/{table}", rows, "batch_id", batches)

    def loaded_files(self, table: str) -> DataFrame | None:
        """Files of completed loads: ``file_path``, ``file_modification_time``, ``batch_id``."""
        return self._read(self.path("loaded", table))

    def known_files(self, table: str) -> DataFrame | None:
        """Files that must not be loaded again: ``file_path`` and ``file_modification_time``.

        Those of the delivered table are added to the record of loads the first time, so that
        later loads read the short record and not the lineage of all rows.
        """
        seed, loaded = self._seed(table), self.loaded_files(table)
        if seed is not None and (loaded is None or loaded.where(F.col("batch_id") == DELIVERED).isEmpty()):
            (seed.select("file_path", "file_modification_time").distinct().write.mode("overwrite")
             .parquet(self.path("loaded", table, f"batch_id={DELIVERED}")))
            loaded = self.loaded_files(table)
        return None if loaded is None else loaded.select("file_path", "file_modification_time")

    def newest_load(self, table: str) -> int:
        """The batch of the last completed load, -1 before the first."""
        loaded = self.loaded_files(table)
        newest = None if loaded is None else loaded.agg(F.max("batch_id")).first()[0]
        return -1 if newest is None else int(newest)

    def record_load(self, table: str, files: DataFrame, batch_id: int) -> None:
        """Complete a load: its bronze rows count from here on, and its files are not new any more."""
        (files.select(F.col("path").alias("file_path"), F.col("modification_time").alias("file_modification_time"))
         .write.mode("overwrite").parquet(self.path("loaded", table, f"batch_id={batch_id}")))

    def rejected(self, table: str) -> DataFrame | None:
        """The rejected records of all completed loads."""
        df = self._read(self.path("rejected", table))
        return None if df is None else df.where(F.col("batch_id") <= self.newest_load(table))

    def write_rejected(self, table: str, rows: DataFrame, batch_id: int) -> None:
        (rows.drop("batch_id").write.mode("overwrite")
         .parquet(self.path("rejected", table, f"batch_id={batch_id}")))

    # ----------------------------------------------------------- control

    def control(self) -> DataFrame:
        """The current control table of watermarks.

        The table holds one small row per processed table, so its current
        version is kept on the driver after the first read.
        """
        if self._control_rows is None:
            history = self._read(self.path("control", "pipeline_versions"))
            if history is None:
                seed = self._seed("pipeline_versions") if self.seed_control else None
                rows = [] if seed is None else seed.select(*CONTROL_COLUMNS).collect()
                self._control_version = -1
            else:
                self._control_version = history.agg(F.max("version")).first()[0]
                rows = history.where(F.col("version") == self._control_version) \
                    .select(*CONTROL_COLUMNS).collect()
            self._control_rows = [tuple(r) for r in rows]
        return self.spark.createDataFrame(self._control_rows, CONTROL_SCHEMA)

    def watermark(self, table: str, schema: str = BRONZE_SCHEMA) -> int:
        """The last batch of a table that a job has processed; NEVER_PROCESSED before the first."""
        self.control()
        key = (PRODUCTION_CATALOG, schema, table)
        return max((int(mark) for *name, mark in self._control_rows if tuple(name) == key and mark is not None),
                   default=NEVER_PROCESSED)

    def advance(self, table: str, batch: int, schema: str = BRONZE_SCHEMA) -> None:
        """Publish a new version of the control table, with the given watermark."""
        self.control()
        key = (PRODUCTION_CATALOG, schema, table)
        rows = [*{tuple(row[:3]): row for row in self._control_rows if tuple(row[:3]) != key}.values(), (*key, int(batch))]
        version = self._control_version + 1
        (self.spark.createDataFrame(rows, CONTROL_SCHEMA).coalesce(1).write.mode("overwrite")
         .parquet(self.path("control", "pipeline_versions", f"version={version}")))
        self._control_rows, self._control_version = rows, version

    # ------------------------------------------------------- partitioned

    def exists(self, name: str) -> bool:
        """Whether table ``name`` has ever been written."""
        return self._read(self.path(*name.split("/"))) is not None

    def read_partitioned(self, name: str, schema: StructType) -> DataFrame:
        """A partitioned table with its declared schema; empty when never written."""
        df = self._read(self.path(*name.split("/")), schema=schema)
        if df is None:
            return self.spark.createDataFrame([], schema)
        return df.select(*schema.fieldNames())

    def file_rows(self, name: str, partitions: list[str]) -> DataFrame | None:
        """The number of ``rows`` in each file of a partitioned table, with its partition; None when never written."""
        df = self._read(self.path(*name.split("/")))
        if df is None:
            return None
        return df.groupBy(*partitions, F.col("_metadata.file_path").alias("file")).agg(F.count("*").alias("rows"))

    def replace_partitions(self, name: str, rows: DataFrame, partition: str | list[str],
                           touched: list, max_records_per_file: int = 0,
                           reads_target: bool = True) -> None:
        """Make ``rows`` the whole content of the ``touched`` partitions of table ``name``.

        ``partition`` names the partition column (or columns, outermost first);
        ``touched`` lists partition values (tuples for several columns).
        ``rows`` may be computed from the partitions it replaces
        (``reads_target``): it is then checkpointed first.  A touched partition
        without rows is emptied.
        Partitions not in ``touched`` keep their files.
        """
        columns = [partition] if isinstance(partition, str) else list(partition)
        wanted = [v if isinstance(v, tuple) else (v,) for v in touched]
        wanted = list(dict.fromkeys(wanted))
        if not wanted:
            return
        if reads_target:
            checkpoint_root(self.spark)
            fixed = rows.checkpoint(eager=True)
        else:
            fixed = rows
        present = {tuple(r) for r in fixed.select(*columns).distinct().collect()}
        path = self.path(*name.split("/"))
        empty_schema = StructType([f for f in fixed.schema.fields if f.name not in columns])
        for values in wanted:
            if values not in present:
                folder = "/".join(f"{c}={v}" for c, v in zip(columns, values))
                (self.spark.createDataFrame([], empty_schema).write.mode("overwrite")
                 .parquet(f"{path}/{folder}"))
        if present:
            if not max_records_per_file:
                # Without a prepared layout, let adaptive execution size the
                # write tasks: rows of one partition go to few files, and a
                # partition holding a large share of rows is split.
                fixed = fixed.hint("rebalance", *columns)
            (fixed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .option("maxRecordsPerFile", max_records_per_file)
             .partitionBy(*columns).parquet(path))

    def append_version(self, name: str, rows: DataFrame, version: int) -> None:
        """Add version ``version`` to an append-only history table."""
        (rows.hint("rebalance").write.mode("overwrite")
         .parquet(self.path(*name.split("/"), f"version={version}")))

    def read_versions(self, name: str, schema: StructType, after: int) -> DataFrame:
        """Rows of a history table with a version greater than ``after``."""
        df = self._read(self.path(*name.split("/")))
        if df is None:
            return self.spark.createDataFrame([], schema)
        return df.where(F.col("version") > after).select(*schema.fieldNames())

    def rewrite_versions(self, name: str, concerned: Column, values: dict[str, Column]) -> None:
        """Give columns new values in all versions of a history table that hold a ``concerned`` row."""
        df = self._read(self.path(*name.split("/")))
        if df is not None:
            versions = [r[0] for r in df.where(concerned).select("version").distinct().collect()]
            self.replace_partitions(name, df.where(F.col("version").isin(versions)).withColumns(values), "version", versions)

    def count_versions(self, name: str, after: int) -> int:
        """How many versions greater than ``after`` a history table has."""
        df = self._read(self.path(*name.split("/")))
        return 0 if df is None else df.where(F.col("version") > after).select("version").distinct().count()

    def latest_version(self, name: str) -> int:
        """Newest version of a history table, -1 when it has none."""
        df = self._read(self.path(*name.split("/")))
        if df is None:
            return -1
        v = df.agg(F.max("version")).first()[0]
        return -1 if v is None else int(v)
