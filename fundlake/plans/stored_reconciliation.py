"""The price reconciliation as a stored table that follows new, late and corrected statements.

Only the groups (asset class, fund, statement date) whose holdings rows a merge
adds or removes are computed anew.  They are written down before the merge
begins, so that a run that stops is made up for by the next one.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.operators import landing as L
from fundlake.operators.reconcile import price_reconciliation
from fundlake.plans.loading import delivery_key, merge_checked_files, mergeable_files, newest_deliveries, stage_checked_files
from fundlake.plans.warehouse import Warehouse, warehouse_with_holdings
from fundlake.schema import EQUITIES, GOVERNMENT_BOND, RECON_REPORT_COLUMNS
from fundlake.sources import catalog
from fundlake.sources import tables as t
from fundlake.sources.storage import create_marker, exists, names_in
from fundlake.sources.tables import MarketData

GROUP = ["financial_type", "fund_nm", "file_dt"]


def report_table(wh: Warehouse) -> str:
    return f"{wh.database}.price_reconciliation"


def store_reconciliation(wh: Warehouse, market: MarketData) -> None:
    """Compute the report over all holdings and keep it as a table, unless there is one."""
    if not wh.spark.catalog.tableExists(report_table(wh)):
        report = price_reconciliation(wh.holdings(), market).select(*RECON_REPORT_COLUMNS)
        report.write.partitionBy("file_dt").format("parquet").option("path", wh.path("price_reconciliation")).saveAsTable(report_table(wh))


def _changed_groups(checked: DataFrame, files: DataFrame, holdings: DataFrame) -> DataFrame:
    """Groups of the report that lose or gain holdings rows when the files are merged."""
    newest = newest_deliveries(files)
    removed = holdings.join(newest.select("key"), delivery_key(holdings["file_nm"]) == F.col("key"), "left_semi").select(*GROUP)
    added = L.statement_rows(checked).join(newest.select("file_nm"), "file_nm", "left_semi").select(*GROUP)
    return removed.unionByName(added).where(F.col("financial_type").isin(EQUITIES, GOVERNMENT_BOND)).distinct()


def _replace_groups(wh: Warehouse, market: MarketData, groups: DataFrame, run_id: str) -> None:
    """Compute ``groups`` anew from all their holdings rows; other rows of the stored report stay as they are."""
    spark, stored = wh.spark, wh.spark.table(report_table(wh))
    dates = groups.select("file_dt").distinct()
    fresh = price_reconciliation(wh.holdings().join(groups, GROUP, "left_semi"), market)
    kept = stored.join(dates, "file_dt", "left_semi").join(groups, GROUP, "left_anti")
    path = wh.path(f"report_staging/run={run_id}")
    kept.select(*RECON_REPORT_COLUMNS).unionByName(fresh.select(*RECON_REPORT_COLUMNS)).write.parquet(path)
    staged = spark.read.parquet(path)
    emptied = stored.select("file_dt").distinct().join(dates, "file_dt", "left_semi").join(staged, "file_dt", "left_anti").collect()
    catalog.replace_dates(staged, report_table(wh), [row["file_dt"] for row in emptied])


def incremental_reconciliation(landing: DataFrame, wh: Warehouse, market: MarketData) -> DataFrame:
    """Merge the landing files into holdings and bring the stored report up to date.

    The newest delivery of each statement replaces earlier ones.  Returns the
    whole report; ``refreshed`` marks the groups that were computed anew,
    those left over from a run that stopped included.  Holdings must not
    change in other ways between runs.  Only one run may go on at a time.
    """
    spark, run_id = wh.spark, uuid.uuid4().hex[:12]
    store_reconciliation(wh, market)
    checked = stage_checked_files(landing, wh, run_id)
    _changed_groups(checked, mergeable_files(checked, wh, run_id), wh.holdings()).write.parquet(wh.path(f"report_groups/{run_id}"))
    merge_checked_files(checked, wh, run_id)
    # groups without a file at the end were never complete, and their merge didn't begin
    noted = [run for run in names_in(spark, wh.path("report_groups")) if exists(spark, wh.path(f"report_groups/{run}/_SUCCESS"))]
    runs = [run for run in noted if not exists(spark, wh.path(f"report_refreshed/{run}"))]
    groups = reduce(DataFrame.unionByName, [spark.read.parquet(wh.path(f"report_groups/{run}")) for run in runs]).distinct()
    _replace_groups(wh, market, groups, run_id)
    for run in runs:
        create_marker(spark, wh.path(f"report_refreshed/{run}"))
    report = spark.table(report_table(wh)).join(groups.withColumn("refreshed", F.lit(True)), GROUP, "left")
    return report.select(*RECON_REPORT_COLUMNS, F.coalesce("refreshed", F.lit(False)).alias("refreshed"))


def run_incremental_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """The stored reconciliation after the landing folder is merged; only groups it touches are computed anew."""
    wh = warehouse_with_holdings(spark, "stored-reconciliation", t.holdings(spark, folder))
    return incremental_reconciliation(t.statement_files(spark, folder), wh, t.market_data(spark, folder))
