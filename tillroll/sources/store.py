"""Where jobs store tables, and how.

Stored tables are Parquet folders replaced as a whole on each run, so a rerun leaves the same
contents. Jobs take an explicit target folder; without one they use
a fresh run folder under the session's shared checkpoint location (``spark.checkpoint.dir``),
which on a cluster is the shared file system every executor can reach.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.files import children, exists

# Marks a folder of new tables as complete.
READY = "_READY"
OUTPUT_DIR_KEY = "spark.tillroll.outputDir"


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Read from the session; only a local session without one gets a fresh local folder.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    root = (sc.getCheckpointDir() if sc is not None else None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if sc is None or not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs on a cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-checkpoint-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``: under ``spark.tillroll.outputDir`` if set, else
    under the shared checkpoint folder."""
    base = spark.conf.get(OUTPUT_DIR_KEY, None) or f"{shared_root(spark)}/tillroll"
    return f"{base.rstrip('/')}/{job}/{uuid.uuid4().hex}"


def table_location(target_dir: str, name: str) -> str:
    return f"{target_dir.rstrip('/')}/{name}"


def write_table(df: DataFrame, target_dir: str, name: str, partition_by: list[str] | None = None) -> str:
    """Replace table ``name`` under ``target_dir`` with ``df``; returns its location."""
    path = table_location(target_dir, name)
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def incoming(target_dir: str) -> str:
    """Where tables wait that replace those of ``target_dir`` together."""
    return f"{target_dir.rstrip('/')}.incoming"


def read_table(spark: SparkSession, target_dir: str, name: str) -> DataFrame:
    """Table ``name`` of ``target_dir``, or the complete new one that is about to replace it."""
    for folder in children(spark, incoming(target_dir)):
        if exists(spark, f"{folder}/{READY}") and exists(spark, f"{folder}/{name}"):
            return spark.read.parquet(f"{folder}/{name}")
    return spark.read.parquet(table_location(target_dir, name))


def write_tables(tables: Mapping[str, DataFrame], target_dir: str) -> dict[str, str]:
    """Replace every stored table under ``target_dir``; ``tables`` maps raw table names to
    cleaned DataFrames, stored under their stored names (order lines as ``sales``)."""
    from tillroll.schemas import STORED_NAMES

    return {name: write_table(df, target_dir, STORED_NAMES.get(name, name)) for name, df in tables.items()}


def load_tables(spark: SparkSession, target_dir: str) -> dict[str, DataFrame]:
    """The five stored tables under ``target_dir``, keyed by raw table name."""
    from tillroll.schemas import RAW_TABLES, STORED_NAMES

    return {name: read_table(spark, target_dir, STORED_NAMES[name]) for name in RAW_TABLES}


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new run folder of ``job`` and read back, so that what follows neither
    repeats its work nor depends on a lost executor."""
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
