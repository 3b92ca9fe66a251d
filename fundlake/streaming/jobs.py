"""Continuously maintained reports.

The reports aggregate in the streaming state store (checkpointed), in
complete mode; each micro-batch replaces the published result with the
current one, which makes a replayed batch harmless.  No watermark is set, so
late rows are never dropped: the state holds one row per report key, the size
of the report itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fundlake.functions.dates import month_label
from fundlake.operators.performance import best_fund_from_summary, equity_rows
from fundlake.operators.reconcile import DIFF, all_price_matches
from fundlake.schema import WIDE_MONEY
from fundlake.sources.storage import newest_version
from fundlake.sources.tables import MarketData


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of Parquet files under ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _publish_complete(result: DataFrame, output_path: str, checkpoint: str, name: str,
                      transform=None) -> StreamingQuery:
    """Run an aggregating stream in complete mode, publishing each batch as a new version.

    Every micro-batch writes the whole current result into its own folder
    under ``output_path`` (named by batch number, plus a unique suffix so a
    replayed batch never collides with a half-written attempt).  Nothing is
    overwritten or deleted; :func:`read_published` returns the newest
    complete version, so readers never see a partly written result.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("errorifexists").parquet(f"{output_path}/v{batch_id:012d}-{uuid.uuid4().hex[:8]}")

    return (
        result.writeStream.outputMode("complete")
        .queryName(name)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )


def read_published(spark: SparkSession, output_path: str) -> DataFrame:
    """The newest completely written version under ``output_path``."""
    latest = newest_version(spark, output_path)
    if latest is None:
        raise FileNotFoundError(f"no complete version under {output_path}")
    return spark.read.parquet(latest)


# --- month-end quotes --------------------------------------------------------

def equity_last_quote_stream(equity_prices: DataFrame) -> DataFrame:
    """Streaming aggregate: last non-NULL quote of each equity and month."""
    q = equity_prices.where(F.col("PRICE").isNotNull())
    return q.groupBy(
        F.col("SYMBOL").alias("code"), month_label(F.col("DATETIME")).alias("month")
    ).agg(F.max(F.struct(F.col("DATETIME"), F.col("PRICE"))).alias("last"))


def _last_quote_columns(agg: DataFrame) -> DataFrame:
    return agg.select(
        "code",
        "month",
        F.col("last.DATETIME").alias("last_time"),
        F.to_date(F.col("last.DATETIME")).alias("last_date"),
        F.col("last.PRICE").alias("last_price"),
    )


def start_month_end_quotes(equity_prices: DataFrame, output_path: str, checkpoint: str) -> StreamingQuery:
    return _publish_complete(
        equity_last_quote_stream(equity_prices), output_path, checkpoint,
        "equity_last_quotes", _last_quote_columns,
    )


# --- price reconciliation ----------------------------------------------------

def recon_stream(holdings: DataFrame, market: MarketData) -> DataFrame:
    """Streaming aggregate of the reconciliation: stream-static joins, then one aggregate."""
    pairs = all_price_matches(holdings, market)
    return pairs.groupBy("financial_type", "fund_nm", "file_dt").agg(
        F.sum("price").cast(WIDE_MONEY).alias("instrument_price"),
        F.sum("reference_price").alias("reference_price"),
        F.sum(F.col("row_diff").cast(DIFF)).cast("double").alias("price_diff"),
    )


def start_price_reconciliation(holdings: DataFrame, market: MarketData, output_path: str,
                               checkpoint: str) -> StreamingQuery:
    return _publish_complete(recon_stream(holdings, market), output_path, checkpoint, "price_recon")


# --- best fund ---------------------------------------------------------------

def pnl_stream(holdings: DataFrame) -> DataFrame:
    """Streaming aggregate: net realised P&L per equity fund and statement date."""
    return equity_rows(holdings).groupBy("fund_nm", "file_dt").agg(
        F.sum("realised_p_l").cast(WIDE_MONEY).alias("profit_or_loss")
    )


def start_best_fund(holdings: DataFrame, output_path: str, checkpoint: str) -> StreamingQuery:
    """Keep the best-fund report current; a late row re-ranks its date and later totals."""
    return _publish_complete(
        pnl_stream(holdings), output_path, checkpoint, "best_fund", best_fund_from_summary
    )
