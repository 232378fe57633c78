"""Reading the input tables with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from dockledger.config import file_system
from dockledger.schemas import TABLES


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` as a stream.

    A table stored as a folder is streamed from that folder, and new part files arrive as micro-batches.
    A single file is picked out of ``data_dir`` by its name.
    """
    r = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    path, fs = file_system(spark, table := f"{data_dir.rstrip('/')}/{name}.parquet")
    if fs.getFileStatus(path).isDirectory():
        return r.parquet(table)
    return r.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


@dataclass
class IntakeTables:
    """The inputs of a batch intake run."""

    submissions: DataFrame
    fee_lines: DataFrame
    customers: DataFrame
    fees: DataFrame
    ledger: DataFrame | None = None

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str, with_ledger: bool = True) -> "IntakeTables":
        return cls(
            submissions=read_table(spark, data_dir, "submissions"),
            fee_lines=read_table(spark, data_dir, "fee_lines"),
            customers=read_table(spark, data_dir, "customer_catalog"),
            fees=read_table(spark, data_dir, "fee_catalog"),
            ledger=read_table(spark, data_dir, "ledger_entries") if with_ledger else None,
        )
