"""Loading statement files into the holdings table, and the jobs around it.

A load parses and checks every landing file once, per file and in
parallel, and stages the verdicts with the records in the run folder.  The
quarantine list, the per-file row counts and the row append all read that
staging table, so nothing reaches holdings before every file has been
checked, and all three see the same snapshot of the folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.operators import landing as L
from fundlake.operators.quality import holdings_dedup
from fundlake.operators.reconcile import DIFF, all_price_matches
from fundlake.plans.load_log import LoadLog
from fundlake.plans.report_views import folder_sources, publish_reports
from fundlake.plans.warehouse import Warehouse, new_warehouse, warehouse_with_holdings
from fundlake.schema import (
    BEST_FUND_REPORT_COLUMNS,
    BEST_FUND_VIEW,
    HOLDINGS_COLUMNS,
    RECON_VIEW,
    WIDE_MONEY,
)
from fundlake.sources import catalog, export
from fundlake.sources import tables as t
from fundlake.sources.jdbc import holdings_jdbc_roundtrip
from fundlake.sources.landing import read_landing_folder
from fundlake.sources.storage import exists
from fundlake.sources.tables import MarketData


def stage_checked_files(landing: DataFrame, wh: Warehouse, run_id: str, skip_loaded: bool = False) -> DataFrame:
    """Parse and check every landing file once and keep the result as this run's staging table.

    The staged table holds each file's verdict and its records, and whether
    holdings already had rows of it; the quarantine list, the row counts and
    the row load all read it, so they see the same snapshot of the landing
    folder and no file is parsed twice.
    """
    checked = L.file_checks(L.parsed_files(L.spread_files(landing)))
    loaded = wh.holdings().select("file_nm").distinct().withColumn("loaded_before", F.lit(True))
    checked = checked.join(loaded, "file_nm", "left")
    if skip_loaded:
        checked = checked.where(F.col("loaded_before").isNull())
    checked.select(
        "file_path", "file_nm", "fund_nm", "file_dt", "modified_at", "reason", "records", "loaded_before"
    ).write.mode("error").parquet(_staged_path(wh, run_id))
    return _staged(wh, run_id)


def _staged_path(wh: Warehouse, run_id: str) -> str:
    return wh.path(f"staged_files/run={run_id}")


def _staged(wh: Warehouse, run_id: str) -> DataFrame:
    return wh.spark.read.parquet(_staged_path(wh, run_id))


def _record(staged: DataFrame, wh: Warehouse, run_id: str) -> None:
    """Add the load's rejected files to the quarantine list and its row counts to the audit, each once."""
    rejected = staged.where(F.col("reason").isNotNull()).select("file_path", "file_nm", "reason")
    for rows, path in ((rejected, wh.quarantine_path), (L.rows_per_file_audit(staged), wh.audit_path)):
        rows = rows.withColumn("run_id", F.lit(run_id))
        if exists(wh.spark, path):
            recorded = wh.spark.read.schema(rows.schema).parquet(path)
            rows = rows.join(recorded.where(F.col("run_id") == run_id).select("file_nm"), "file_nm", "left_anti").select(*rows.columns)
        rows.write.mode("append").parquet(path)


def complete_stopped_loads(wh: Warehouse) -> None:
    """Append what is missing of the loads that stopped after their first rows may have got into holdings.

    Each new file's rows in holdings are compared with its staged ones, so all
    of them are there once afterwards, and stopping this does no harm.  Files
    that holdings had before such a load began stay as they are, for nothing
    tells their earlier rows from later ones.  Only one load may run at a time.
    """
    log = LoadLog(wh)
    for run_id in log.stopped():
        staged = _staged(wh, run_id)
        new = staged.where(F.col("loaded_before").isNull())
        held = wh.holdings().join(new.select("file_nm").distinct(), "file_nm", "left_semi")
        missing = L.statement_rows(new).select(*HOLDINGS_COLUMNS).exceptAll(held.select(*HOLDINGS_COLUMNS))
        catalog.append_holdings(missing.checkpoint(), wh.holdings_table)
        _record(staged, wh, run_id)
        log.end(run_id)


def load_statements(landing: DataFrame, wh: Warehouse, skip_loaded: bool = False, run_id: str | None = None) -> DataFrame:
    """Validate and load a landing folder into the warehouse holdings table.

    Completes loads that stopped, then stages every file's verdict and
    records, appends the rows of every file that passed, and then the
    quarantine list and the per-file row counts, so that these never name a
    file whose rows aren't in holdings.  With ``skip_loaded`` files whose name
    is already in holdings are left out, so a rerun after a stop adds only
    what the stopped run did not.  A ``run_id`` that has been loaded isn't
    loaded again.  Returns all rows that holdings has of the files this run
    loaded.
    """
    log, run_id = LoadLog(wh), run_id or uuid.uuid4().hex[:12]
    complete_stopped_loads(wh)
    if log.has_ended(run_id):
        staged = _staged(wh, run_id)
    else:
        if exists(wh.spark, _staged_path(wh, run_id)):
            # an attempt under this name stopped while it staged files; nothing of it is in holdings
            return load_statements(landing, wh, skip_loaded, f"{run_id}-again")
        staged = stage_checked_files(landing, wh, run_id, skip_loaded)
        log.begin(run_id)
        catalog.append_holdings(L.statement_rows(staged), wh.holdings_table)
        _record(staged, wh, run_id)
        log.end(run_id)
    added = staged.where(F.col("reason").isNull()).select("file_nm")
    return wh.holdings().join(added, "file_nm", "left_semi").select(*HOLDINGS_COLUMNS)


def export_reports(spark: SparkSession, reports_path: str) -> None:
    """Export both published reports as CSV, replacing earlier exports."""
    export.export_csv(spark.table(RECON_VIEW), f"{reports_path}/recon_report")
    export.export_csv(spark.table(BEST_FUND_VIEW), f"{reports_path}/best_fund_report", ordered=True)


def monthly_reporting_run(landing: DataFrame, market_folder: str, wh: Warehouse) -> DataFrame:
    """Ensure the table, load the landing files, publish both views and export both reports.

    ``market_folder`` holds the security masters and price tables.  Returns
    the reconciliation view after the load.
    """
    spark = wh.spark
    catalog.create_holdings_table(spark, wh.holdings_table, f"{wh.root}/holdings")
    load_statements(landing, wh)
    publish_reports(spark, folder_sources(market_folder, catalog.files_of(spark, wh.holdings_table)))
    export_reports(spark, wh.reports_path)
    return spark.table(RECON_VIEW)


def reports_from_folder(spark: SparkSession, landing_folder: str, market_folder: str, wh: Warehouse | None = None) -> DataFrame:
    """Both reports from a folder of statement CSV files; returns the reconciliation.

    Loads the files into the warehouse's holdings table, a new one by default,
    and publishes and exports the reports.
    """
    return monthly_reporting_run(read_landing_folder(spark, landing_folder), market_folder, wh or new_warehouse(spark, "folder"))


def recon_change_after_load(holdings: DataFrame, new_rows: DataFrame, market: MarketData) -> DataFrame:
    """Reconciliation rows that a load adds ('new') or changes ('changed').

    Current and incoming rows go through one match and one aggregate, which
    sums every pair for the after view and only the current rows' pairs for
    the before view; a group with no current pair is new.
    """
    tagged = holdings.select(*HOLDINGS_COLUMNS).withColumn("_old", F.lit(True)).unionByName(
        new_rows.select(*HOLDINGS_COLUMNS).withColumn("_old", F.lit(False))
    )
    m = all_price_matches(tagged, market, keep=["_old"])
    old = F.col("_old")
    diff = F.col("row_diff").cast(DIFF)
    key = ["financial_type", "fund_nm", "file_dt"]
    sums = m.groupBy(*key).agg(
        F.sum("price").cast(WIDE_MONEY).alias("after_instrument_price"),
        F.sum("reference_price").alias("after_reference_price"),
        F.sum(diff).cast("double").alias("after_price_diff"),
        F.sum(F.when(old, F.col("price"))).cast(WIDE_MONEY).alias("before_instrument_price"),
        F.sum(F.when(old, F.col("reference_price"))).alias("before_reference_price"),
        F.sum(F.when(old, diff)).cast("double").alias("before_price_diff"),
        F.max(old.cast("int")).alias("in_before"),
    )

    def same_double(x, y):
        return (x.isNull() & y.isNull()) | (
            x.isNotNull() & y.isNotNull()
            & (F.abs(x - y) <= F.lit(1e-9) * F.greatest(F.abs(x), F.abs(y)))
        )

    unchanged = (
        F.col("after_instrument_price").eqNullSafe(F.col("before_instrument_price"))
        & same_double(F.col("after_reference_price"), F.col("before_reference_price"))
        & same_double(F.col("after_price_diff"), F.col("before_price_diff"))
    )
    status = F.when(F.col("in_before") == 0, "new").when(~unchanged, "changed")
    new_group = F.col("in_before") == 0
    return sums.select(
        *key,
        status.alias("status"),
        F.when(~new_group, F.col("before_instrument_price")).alias("before_instrument_price"),
        F.when(~new_group, F.col("before_price_diff")).alias("before_price_diff"),
        "after_instrument_price",
        "after_price_diff",
    ).where(F.col("status").isNotNull())


def delivery_key(file_nm):
    """File name with a final ' corrected' or ' (1)' before '.csv' removed."""
    return F.regexp_replace(file_nm, r"( corrected| \(1\))\.csv$", ".csv")


def newest_deliveries(landing_files: DataFrame) -> DataFrame:
    """(key, file_nm) of the last delivery of each statement; of equally old ones the greatest name wins."""
    keyed = landing_files.select("file_nm", "modified_at", delivery_key(F.col("file_nm")).alias("key"))
    return keyed.groupBy("key").agg(F.max(F.struct("modified_at", "file_nm")).alias("w")).select("key", "w.file_nm")


def redelivery_merge(holdings: DataFrame, landing_rows: DataFrame, landing_files: DataFrame) -> DataFrame:
    """Holdings after merging re-delivered statements: the newest delivery of each key wins.

    A statement that the landing folder delivers again loses all its earlier
    rows, whichever file name they came under; of several deliveries the last
    modified wins, then the greatest file name.  Statements that it doesn't
    deliver stay as they are.  The winners are chosen among files, not rows.
    """
    winners = newest_deliveries(landing_files)
    keep_held = holdings.join(winners.select("key"), delivery_key(holdings["file_nm"]) == F.col("key"), "left_anti")
    keep_landed = landing_rows.join(winners.select("file_nm"), "file_nm", "left_semi")
    return keep_held.select(*HOLDINGS_COLUMNS).unionByName(keep_landed.select(*HOLDINGS_COLUMNS))


def merge_redeliveries(landing: DataFrame, wh: Warehouse) -> DataFrame:
    """Merge re-delivered statements into the warehouse holdings table in place.

    Only the file_dt partitions that gain or lose rows are rewritten: the
    merged rows of those dates are first staged as Parquet (which also cuts
    the lineage to the table being rewritten), then swapped in with a
    dynamic partition overwrite.  That leaves dates alone which have no rows
    any more, so these are overwritten one by one.  Bad landing files are
    quarantined.
    """
    run_id = uuid.uuid4().hex[:12]
    return merge_checked_files(stage_checked_files(landing, wh, run_id), wh, run_id)


def mergeable_files(checked: DataFrame, wh: Warehouse, run_id: str) -> DataFrame:
    """The staged files that passed, without their records, in a small table of their own.

    Spark knows its size before it plans a join with holdings, so holdings rows
    needn't travel to meet a list of files that fits in memory.
    """
    path = wh.path(f"mergeable_files/run={run_id}")
    if not exists(wh.spark, f"{path}/_SUCCESS"):
        L.loadable_files(checked).select("file_nm", "fund_nm", "file_dt", "modified_at").write.mode("error").parquet(path)
    return wh.spark.read.parquet(path)


def merge_checked_files(checked: DataFrame, wh: Warehouse, run_id: str) -> DataFrame:
    """The merge of :func:`merge_redeliveries` for files that are staged already."""
    spark = wh.spark
    checked.where(F.col("reason").isNotNull()).select("file_path", "file_nm", "reason").withColumn(
        "run_id", F.lit(run_id)
    ).write.mode("append").parquet(wh.quarantine_path)
    files = mergeable_files(checked, wh, run_id)
    rows = L.statement_rows(checked)
    holdings = wh.holdings()
    merged = redelivery_merge(holdings, rows, files)

    keys = files.select(delivery_key(F.col("file_nm")).alias("key")).distinct()
    touched_held = holdings.select("file_nm", "file_dt").distinct().withColumn(
        "key", delivery_key(F.col("file_nm"))
    ).join(keys, "key", "left_semi").select("file_dt")
    touched = touched_held.unionByName(files.select("file_dt")).distinct()
    staged_path = wh.path(f"merge_staging/run={run_id}")
    # as few dates as a calendar has
    merged.join(F.broadcast(touched), "file_dt", "left_semi").select(*HOLDINGS_COLUMNS).write.mode("error").parquet(
        staged_path
    )
    staged = spark.read.parquet(staged_path)
    emptied = [r["file_dt"] for r in touched_held.join(staged, "file_dt", "left_anti").distinct().collect()]
    catalog.replace_dates(staged, wh.holdings_table, emptied)
    return wh.holdings()


# --- jobs over a folder of tables -------------------------------------------

def _checked(spark: SparkSession, folder: str) -> DataFrame:
    return L.file_checks(L.parsed_files(t.statement_files(spark, folder)))


def run_file_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Files a load considers: names ending in ``.csv``, with size and modification time."""
    return L.file_discovery(t.statement_files(spark, folder))


def run_file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Fund, raw date text, statement date and layout number parsed from every file name (four
    layouts, first match wins; ``Zentha``/``Orvex`` and ``Qirra`` funds write month first).
    """
    return L.file_manifest(t.statement_files(spark, folder))


def run_statement_raw_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Every CSV record of every file with its width and fields 1-8 as text."""
    return L.statement_raw_staging(L.parsed_files(t.statement_files(spark, folder)))


def run_statement_width_check(spark: SparkSession, folder: str) -> DataFrame:
    """Header width and the narrowest and widest data records of each file."""
    return L.statement_width_check(L.parsed_files(t.statement_files(spark, folder)))


def run_bad_file_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Files that must not load, with the first failing check (empty, name, date, width, number)."""
    return L.bad_file_quarantine(_checked(spark, folder))


def run_rows_per_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows each loaded file contributed (0 for header-only files)."""
    return L.rows_per_file_audit(_checked(spark, folder))


def run_load_verification(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each loadable file's rows stand in holdings completely and once."""
    return L.load_verification(_checked(spark, folder), t.holdings(spark, folder))


def run_late_statement_files(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded files that arrived more than 31 days after their statement date."""
    return L.late_statement_files(_checked(spark, folder))


def run_ingest_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landing folder into a new, empty holdings table and return its rows."""
    wh = new_warehouse(spark, "ingest")
    catalog.create_holdings_table(spark, wh.holdings_table, f"{wh.root}/holdings")
    load_statements(t.statement_files(spark, folder), wh)
    return wh.holdings()


def run_resume_ingest_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Restartable load on top of the given holdings: returns the rows it adds."""
    wh = warehouse_with_holdings(spark, "resume", t.holdings(spark, folder))
    return load_statements(t.statement_files(spark, folder), wh, skip_loaded=True)


def run_monthly_reporting_run(spark: SparkSession, folder: str) -> DataFrame:
    """Ensure the table, load the folder, publish both views, export both CSVs; returns the
    reconciliation.
    """
    wh = warehouse_with_holdings(spark, "monthly", t.holdings(spark, folder))
    return monthly_reporting_run(t.statement_files(spark, folder), folder, wh)


def run_recon_change_after_load(spark: SparkSession, folder: str) -> DataFrame:
    """Reconciliation rows a load would add or change, before they are published."""
    rows = L.statement_rows(_checked(spark, folder))
    return recon_change_after_load(t.holdings(spark, folder), rows, t.market_data(spark, folder))


def run_statement_redelivery_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Holdings after merging re-delivered and corrected files (newest delivery wins), rewritten in
    place per date.
    """
    wh = warehouse_with_holdings(spark, "upsert", t.holdings(spark, folder))
    return merge_redeliveries(t.statement_files(spark, folder), wh)


def run_create_holdings_table(spark: SparkSession, folder: str) -> DataFrame:
    """Ensure a holdings table over the given holdings; it exists, so it is left as is."""
    wh = new_warehouse(spark, "table")
    catalog.register_existing_table(spark, wh.holdings_table, f"{folder.rstrip('/')}/{t.HOLDINGS}.parquet")
    return catalog.create_holdings_table(spark, wh.holdings_table)


def run_publish_report_views(spark: SparkSession, folder: str) -> DataFrame:
    """Both reports published as views; returns the best-fund view."""
    publish_reports(spark, folder_sources(folder))
    return spark.table(BEST_FUND_VIEW)


def run_export_report_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Both reports exported as CSV; returns the best-fund export read back as text."""
    wh = new_warehouse(spark, "export")
    publish_reports(spark, folder_sources(folder))
    export_reports(spark, wh.reports_path)
    return export.read_exported_csv(spark, f"{wh.reports_path}/best_fund_report", BEST_FUND_REPORT_COLUMNS)


def run_holdings_jdbc_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Round trip through an embedded Derby database kept in the run folder."""
    wh = new_warehouse(spark, "jdbc")
    local = wh.path("derby").removeprefix("file:")
    url = f"jdbc:derby:{local};create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    return holdings_jdbc_roundtrip(t.holdings(spark, folder), url, "HOLDINGS", props)


def write_deduplicated_holdings(holdings: DataFrame, wh: Warehouse, name: str = "holdings_dedup") -> DataFrame:
    """Write holdings with repeated loads undone as a new table partitioned by file_dt."""
    table = f"{wh.database}.{name}"
    holdings_dedup(holdings).write.partitionBy("file_dt").format("parquet").option(
        "path", wh.path(name)
    ).saveAsTable(table)
    return wh.spark.table(table).select(*HOLDINGS_COLUMNS)


def run_holdings_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Holdings with repeated loads of a file undone, written as a new table."""
    return write_deduplicated_holdings(t.holdings(spark, folder), new_warehouse(spark, "dedup"))
