"""Session settings, shared work folders and guarded broadcasts."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Catalog-sized tables are broadcast only when they hold at most this many rows.
BROADCAST_MAX_ROWS = 100_000

# While a table is written: its shuffle files go as soon as that ends, and Python tasks get few rows at a time, as texts may be long.
WRITING = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
}


def build_session(app_name: str = "dockledger", master: str | None = None, shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Session with the settings the jobs are tuned for (AQE, skew joins, UTC)."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir``.  Only a local-mode session without that
    setting gets a private temporary folder; a cluster session must name one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    conf_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        if not current:
            sc.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    if current:
        # The context appends a random subfolder; its parent is the shared root.
        return current.rsplit("/", 1)[0]
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="dockledger-ckpt-")
    sc.setCheckpointDir(local)
    return local


def file_system(spark: SparkSession, path: str):
    """The Hadoop path and file system of ``path``, the cluster's default one if it names none."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def work_dir(spark: SparkSession, name: str) -> str:
    """The full URI of a new, unique folder under the shared checkpoint root for one run of a job."""
    p, fs = file_system(spark, f"{checkpoint_root(spark)}/dockledger/{name}-{uuid.uuid4().hex[:12]}")
    fs.mkdirs(p)
    return fs.makeQualified(p).toString()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold for a while."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _write(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read back."""
    with settings(df.sparkSession, WRITING):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new shared work folder and read it back with its schema.

    Like a checkpoint it cuts the lineage, but later readers get only the columns they ask for.
    """
    return _write(df, f"{checkpoint_root(df.sparkSession)}/dockledger/{name}-{uuid.uuid4().hex[:12]}")


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A function like ``saved`` whose tables are deleted when the ``with`` block ends.

    What is computed from them must be stored within the block.
    """
    folder, fs = file_system(spark, f"{checkpoint_root(spark)}/dockledger/temporary-{uuid.uuid4().hex[:12]}")
    try:
        yield lambda df, name: _write(df, f"{folder.toString()}/{name}")
    finally:
        fs.delete(folder, True)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder (``spark.checkpoint.dir``) and cut its lineage.

    Later stages and retried tasks read the saved rows and never recompute (or
    renumber) them.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast hint for a catalog-sized table, given only after its size is checked.

    Above the bound the table is returned as is and the planner picks a shuffle join.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def large(df: DataFrame) -> DataFrame:
    """Join hint for a table that grows with the input, so that it is shuffled and never broadcast.

    The planner judges a table by its compressed files, which can be many times smaller than its rows in memory.
    """
    return df.hint("merge")
