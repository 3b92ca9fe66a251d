"""Where a job keeps its tables: a database and folders under the shared checkpoint folder."""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fundlake.schema import HOLDINGS_COLUMNS
from fundlake.session import new_run_dir
from fundlake.sources import catalog


@dataclass(frozen=True)
class Warehouse:
    """A job's catalog database and output folders, all on shared storage."""

    spark: SparkSession
    root: str
    database: str

    @property
    def holdings_table(self) -> str:
        return f"{self.database}.holdings"

    @property
    def quarantine_path(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def audit_path(self) -> str:
        return f"{self.root}/load_audit"

    @property
    def reports_path(self) -> str:
        return f"{self.root}/reports"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def holdings(self) -> DataFrame:
        return self.spark.table(self.holdings_table)


def new_warehouse(spark: SparkSession, label: str) -> Warehouse:
    """A fresh warehouse for one run, under ``spark.checkpoint.dir``."""
    root = new_run_dir(spark, label)
    database = f"fundlake_{re.sub(r'[^A-Za-z0-9_]', '_', label)}_{uuid.uuid4().hex[:10]}"
    catalog.ensure_database(spark, database, f"{root}/db")
    return Warehouse(spark, root, database)


def warehouse_with_holdings(spark: SparkSession, label: str, holdings: DataFrame) -> Warehouse:
    """A fresh warehouse whose holdings table starts with the given rows."""
    wh = new_warehouse(spark, label)
    catalog.create_holdings_table(spark, wh.holdings_table, f"{wh.root}/holdings")
    rows = holdings.select(*HOLDINGS_COLUMNS)
    cores = spark.sparkContext.defaultParallelism
    if rows.rdd.getNumPartitions() < cores:
        # a table read as fewer partitions than cores (one Parquet row group)
        # is small; spreading it by date lets each task write whole dates,
        # one file per date folder instead of one per task and date
        rows = rows.repartition(cores, "file_dt")
    catalog.append_holdings(rows, wh.holdings_table)
    return wh
