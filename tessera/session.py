"""Session helpers: reading the input tables and finding shared working space.

Jobs write their tables below the folder the cluster names in
``spark.checkpoint.dir``, which must be shared storage that survives the
loss of an executor.  Only when no such folder is configured (a local
session, as in tests) is a private temporary folder set up instead.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{tables_dir}/{name}.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, configuring a local one only when none is set."""
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tessera-checkpoints-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path for one run's tables, below the checkpoint folder."""
    return f"{checkpoint_root(spark)}/tessera/{label}-{uuid.uuid4().hex[:12]}"
