"""Streaming jobs: split a table into arriving files, stop midway, restart, compare with batch."""

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from fundlake.operators import landing as L
from fundlake.operators import quotes as q
from fundlake.operators import reconcile as rc
from fundlake.sources import tables as t
from fundlake.plans.streams import start_statement_load
from fundlake.plans.warehouse import new_warehouse
from fundlake.sources.catalog import create_holdings_table
from fundlake.streaming import jobs as S
from tests.conftest import assert_rows_equal, sf_dir, spark_rows


def split_into_files(df, folder, n_parts, order_col=None):
    """Write ``df`` as ``n_parts`` Parquet files, one per arrival batch.

    With ``order_col`` the files arrive in that order (late rows first when
    it is descending); otherwise rows are spread by hash.
    """
    if order_col is not None:
        part = F.ntile(n_parts).over(Window.orderBy(order_col)) - 1
    else:
        part = F.pmod(F.xxhash64(*df.columns), F.lit(n_parts))
    with_part = df.withColumn("_p", part)
    paths = []
    for i in range(n_parts):
        p = os.path.join(folder, f"part-{i:03d}")
        with_part.where(F.col("_p") == i).drop("_p").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def run_in_two_goes(spark, table, n_parts, start, order_col=None):
    """Stream the first half of the files, stop, add the rest, restart from the checkpoint."""
    src = tempfile.mkdtemp(prefix="stream-src-")
    staged = tempfile.mkdtemp(prefix="stream-stage-")
    parts = split_into_files(table, staged, n_parts, order_col)
    ckpt = tempfile.mkdtemp(prefix="stream-ckpt-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    glob = os.path.join(src, "*", "*.parquet")
    for i, p in enumerate(parts):
        target = os.path.join(src, os.path.basename(p))
        os.symlink(p, target)
        if i == n_parts // 2 or i == n_parts - 1:
            stream = S.read_stream(spark, glob, table.schema, max_files_per_trigger=2)
            for qry in start(stream, out, ckpt):
                qry.awaitTermination()
    return out


def test_streaming_reconciliation_survives_restart(spark):
    folder = sf_dir("0.001")
    h, m = t.holdings(spark, folder), t.market_data(spark, folder)
    out = run_in_two_goes(spark, h, 5, lambda s, o, c: [S.start_price_reconciliation(s, m, o + "/r", c)])
    assert_rows_equal(spark_rows(S.read_published(spark, out + "/r")), spark_rows(rc.price_reconciliation(h, m)))


def test_streaming_month_end_quotes_survives_restart(spark):
    prices = t.read_table(spark, sf_dir("0.001"), t.EQUITY_PRICES)
    out = run_in_two_goes(spark, prices, 4, lambda s, o, c: [S.start_month_end_quotes(s, o + "/r", c)],
                          order_col=F.col("DATETIME").desc())
    expected = q.last_quote_per_month(
        prices.select(F.col("SYMBOL").alias("code"), F.col("DATETIME").alias("quote_time"), F.col("PRICE").alias("price")),
        ["code"],
    )
    got = S.read_published(spark, out + "/r")
    assert_rows_equal(spark_rows(got.select(*expected.columns)), spark_rows(expected))


def test_streaming_ingest_loads_each_file_once(spark):
    land = t.statement_files(spark, sf_dir("0.001"))
    wh = new_warehouse(spark, "stream_goes")
    create_holdings_table(spark, wh.holdings_table, wh.path("holdings"))
    run_in_two_goes(spark, land, 4, lambda s, o, c: [start_statement_load(s, wh, c)], order_col=F.col("modified_at"))
    spark.catalog.refreshTable(wh.holdings_table)
    checked = L.file_checks(L.parsed_files(land))
    assert_rows_equal(spark_rows(wh.holdings().select(*L.statement_rows(checked).columns)), spark_rows(L.statement_rows(checked)))
    assert spark.read.parquet(wh.quarantine_path).count() == L.bad_file_quarantine(checked).count()
