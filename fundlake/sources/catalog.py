"""Holdings table management and report publishing through Spark's catalog."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fundlake.schema import HOLDINGS_COLUMNS, HOLDINGS_DDL


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")


def create_holdings_table(spark: SparkSession, table: str, location: str | None = None) -> DataFrame:
    """Ensure the holdings table exists; create it empty, partitioned by file_dt, when absent.

    An existing table is left exactly as it is, so running this any number
    of times never drops or rewrites rows.  Returns the table.
    """
    if not spark.catalog.tableExists(table):
        where = f" LOCATION '{location}'" if location else ""
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({HOLDINGS_DDL}) "
            f"USING parquet PARTITIONED BY (file_dt){where}"
        )
    return spark.table(table)


def register_existing_table(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Register Parquet data at ``path`` as a catalog table, unless the name is taken."""
    if not spark.catalog.tableExists(table):
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} USING parquet LOCATION '{path}'")
    return spark.table(table)


# Order of rows inside each written file: the partition column first (the
# writer needs it), then the columns the reports filter and join on, so the
# Parquet row-group statistics let asset-class and symbol filters skip data.
WRITE_ORDER = ["file_dt", "financial_type", "symbol"]


def append_holdings(rows: DataFrame, table: str) -> None:
    """Append rows to the holdings table (no deduplication), one folder per file_dt.

    Rows are dealt out by date first, large dates over several tasks, so the
    number of files follows the data and not tasks times dates.  Each task
    sorts its rows by date, asset class and symbol.
    """
    rows.select(*HOLDINGS_COLUMNS).hint("rebalance", "file_dt").sortWithinPartitions(*WRITE_ORDER).write.insertInto(table, overwrite=False)
    rows.sparkSession.catalog.refreshTable(table)


def replace_dates(rows: DataFrame, table: str, emptied: list[date]) -> None:
    """Replace the ``file_dt`` partitions that ``rows`` has, and empty those in ``emptied``; the others stay.

    ``rows`` must not read from the table.  A dynamic overwrite leaves dates
    alone which have no rows any more, so these are overwritten one by one.
    """
    spark, columns = rows.sparkSession, rows.sparkSession.table(table).columns
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        rows.select(*columns).write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    others = ", ".join(c for c in columns if c != "file_dt")
    for day in emptied:
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (file_dt = DATE'{day}') SELECT {others} FROM {{rows}} WHERE false", rows=rows)
    spark.catalog.refreshTable(table)


def files_of(spark: SparkSession, table: str) -> str:
    """The table's files as a SQL relation that is listed anew for each query; an empty table by its name."""
    if not spark.table(table).inputFiles():
        return table
    detail = {row["col_name"]: row["data_type"] for row in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
    return f"parquet.`{detail['Location']}`"


def publish_view(spark: SparkSession, name: str, sql: str) -> DataFrame:
    """Publish a query as a catalog view, replacing any view of that name, one of this session included."""
    spark.catalog.dropTempView(name)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {sql}")
    return spark.table(name)
