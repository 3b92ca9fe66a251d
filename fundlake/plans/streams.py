"""Streaming jobs over a folder of tables, run until the input is consumed.

Each job streams one table of ``folder`` (its Parquet files are the
arriving files), keeps its checkpoint and output under the shared
checkpoint folder, and returns the published result once the stream has
caught up.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fundlake.plans.loading import load_statements
from fundlake.plans.warehouse import Warehouse, new_warehouse
from fundlake.sources import tables as t
from fundlake.sources.catalog import create_holdings_table
from fundlake.streaming import jobs as S

#: Bounds the work of one micro-batch when a backlog is read.
FILES_A_BATCH = 1000


def table_files(folder: str, name: str) -> str:
    """A glob naming the Parquet file(s) of one table, usable as a stream source."""
    return f"{folder.rstrip('/')}/{{{name}.parquet}}"


def _stream_of(spark: SparkSession, folder: str, name: str) -> DataFrame:
    schema = t.read_table(spark, folder, name).schema
    return S.read_stream(spark, table_files(folder, name), schema, max_files_per_trigger=FILES_A_BATCH)


def run_streaming_month_end_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Last quote of each equity per month from a stream of quotes."""
    wh = new_warehouse(spark, "stream_quotes")
    out = wh.path("equity_last_quotes")
    S.start_month_end_quotes(_stream_of(spark, folder, t.EQUITY_PRICES), out, wh.path("checkpoint")).awaitTermination()
    return S.read_published(spark, out)


def run_streaming_price_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """The reconciliation kept current as holdings rows arrive."""
    wh = new_warehouse(spark, "stream_recon")
    out = wh.path("price_reconciliation")
    S.start_price_reconciliation(
        _stream_of(spark, folder, t.HOLDINGS), t.market_data(spark, folder), out, wh.path("checkpoint")
    ).awaitTermination()
    return S.read_published(spark, out)


def run_streaming_best_fund(spark: SparkSession, folder: str) -> DataFrame:
    """The best-fund report kept current, late rows included."""
    wh = new_warehouse(spark, "stream_best")
    out = wh.path("best_fund_report")
    S.start_best_fund(_stream_of(spark, folder, t.HOLDINGS), out, wh.path("checkpoint")).awaitTermination()
    return S.read_published(spark, out).orderBy("file_dt")


def start_statement_load(landing: DataFrame, wh: Warehouse, checkpoint: str) -> StreamingQuery:
    """Load arriving statement files into the warehouse's holdings table, each file once.

    Every micro-batch is one load, named by the stream and the batch's number.
    A batch that is replayed after a restart is completed if it had stopped,
    and else left as it is.
    """

    def load(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        stream = session.sparkContext.getLocalProperty("sql.streaming.queryId")
        load_statements(batch, replace(wh, spark=session), skip_loaded=True, run_id=f"{stream}-{number}")

    return landing.writeStream.queryName("statement_load").option("checkpointLocation", checkpoint).foreachBatch(load).trigger(availableNow=True).start()


def run_streaming_statement_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Holdings rows loaded exactly once per arriving file, into the holdings table."""
    wh = new_warehouse(spark, "stream_ingest")
    create_holdings_table(spark, wh.holdings_table, wh.path("holdings"))
    start_statement_load(_stream_of(spark, folder, t.STATEMENT_FILES), wh, wh.path("checkpoint")).awaitTermination()
    spark.catalog.refreshTable(wh.holdings_table)
    return wh.holdings()
