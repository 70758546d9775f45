"""Session and output-location helpers.

Jobs that persist something (a typed table, a quarantine table, an index file, a
new version of a store) write below one *workspace* folder. On a cluster that
folder must be shared storage, so it is taken from the session:

1. ``spark.quarry.workspace`` if set;
2. otherwise ``spark.checkpoint.dir`` (or the directory set with
   ``SparkContext.setCheckpointDir``), with ``quarry`` appended.

Only a local-mode session with neither setting gets a fresh temporary folder,
which is also installed as its checkpoint directory. A cluster session without
either setting is an error rather than a silent write to one machine's disk.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WORKSPACE_CONF = "spark.quarry.workspace"


def local_session(app_name: str = "quarry", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """Session for local runs and tests: AQE on, UI off, UTC, a private checkpoint dir."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", os.environ.get("QUARRY_DRIVER_MEMORY", "8g"))
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    checkpoint_root(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session; a temp folder only in local mode."""
    shared = spark.conf.get(WORKSPACE_CONF, None)
    configured = spark.conf.get("spark.checkpoint.dir", None) or (shared and f"{shared.rstrip('/')}/checkpoints")
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir (or spark.quarry.workspace) to a shared folder before running quarry jobs"
        )
    folder = tempfile.mkdtemp(prefix="quarry-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def workspace(spark: SparkSession, *parts: str) -> str:
    """A folder below the workspace root; parts are joined with '/'."""
    root = spark.conf.get(WORKSPACE_CONF, None) or checkpoint_root(spark).rstrip("/") + "/quarry"
    return "/".join([root.rstrip("/"), *parts])


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, never-used folder for one run of a job."""
    return workspace(spark, job, uuid.uuid4().hex)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise an iterative intermediate in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def table_path(root: str, name: str) -> str:
    """Location of a named Parquet table below a tables folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the Parquet tables that live side by side in ``root``."""
    return spark.read.parquet(table_path(root, name))
