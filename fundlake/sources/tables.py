"""Read the fund tables from a folder of Parquet files.

Each table lives at ``<folder>/<name>.parquet``.  The readers only declare
the scan; Catalyst prunes columns and pushes filters into it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

HOLDINGS = "holdings"
STATEMENT_FILES = "statement_files"
EQUITY_REFERENCE = "equity_reference"
EQUITY_PRICES = "equity_prices"
BOND_REFERENCE = "bond_reference"
BOND_PRICES = "bond_prices"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one Parquet table of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def holdings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, HOLDINGS)


def statement_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, STATEMENT_FILES)


@dataclass(frozen=True)
class MarketData:
    """The four market-data tables: two security masters and two price series."""

    equity_reference: DataFrame
    equity_prices: DataFrame
    bond_reference: DataFrame
    bond_prices: DataFrame


def market_data(spark: SparkSession, folder: str) -> MarketData:
    return MarketData(
        equity_reference=read_table(spark, folder, EQUITY_REFERENCE),
        equity_prices=read_table(spark, folder, EQUITY_PRICES),
        bond_reference=read_table(spark, folder, BOND_REFERENCE),
        bond_prices=read_table(spark, folder, BOND_PRICES),
    )
