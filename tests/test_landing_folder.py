"""Reading a real landing folder, in batch and as a stream."""

import os
import tempfile

from fundlake.operators import landing as L
from fundlake.plans.streams import start_statement_load
from fundlake.plans.warehouse import new_warehouse
from fundlake.sources import landing_folder
from fundlake.sources.catalog import create_holdings_table
from fundlake.sources.landing import read_landing_folder, read_landing_stream

HEADER = "Type,Ticker,Name,Id,Px,Qty,Rpl,Mv\n"


def write(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_every_file_of_a_folder_is_read(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="landing-")
    texts = {"A+B 5%.2023-03-31.csv": HEADER + "Equities,AAA,Alpha,1,1,1,1,1\n", "Oak Fund (1).31-01-2024.csv": HEADER, "_Elm.31-01-2024.csv": "é", ".hidden.31-01-2024.csv": "x", "zero.csv": ""}
    for name, text in texts.items():
        write(folder, name, text)
    os.mkdir(f"{folder}/inner.csv")
    monkeypatch.setattr(landing_folder, "TASK_BYTES", 40)
    tasks = landing_folder._Reader(folder).partitions()
    assert len(tasks) > 1 and sum(len(task.files) for task in tasks) == 5
    read = read_landing_folder(spark, folder)
    assert {os.path.basename(r.file_path): r.content for r in read.collect()} == texts
    got = {r.file_nm: (r.fund_nm, str(r.file_dt)) for r in L.file_manifest(read.where("length(content) > 1")).collect()}
    assert got == {"A+B 5%.2023-03-31.csv": ("A+B 5%", "2023-03-31"),
                   "Oak Fund (1).31-01-2024.csv": ("Oak Fund (1)", "2024-01-31")}


def test_streamed_folder_loads_each_file_once(spark):
    folder, wh = tempfile.mkdtemp(prefix="landing-"), new_warehouse(spark, "stream_test")
    create_holdings_table(spark, wh.holdings_table, wh.path("holdings"))
    write(folder, "Elm.31-01-2024.csv", HEADER + "Equities,AAA,Alpha,1,1,1,1,1\nEquities,BBB,Beta,1,2,3,4,5\n")
    write(folder, "broken.csv", HEADER)

    def run():
        start_statement_load(read_landing_stream(spark, folder, 1), wh, wh.path("checkpoint")).awaitTermination()

    run()
    write(folder, "Elm.29-02-2024.csv", HEADER + "Equities,AAA,Alpha,1,1,1,1,1\n")
    run()
    # a stop before the last batch's end was noted in the checkpoint: the batch comes again
    commits = wh.path("checkpoint/commits").removeprefix("file:")
    last = max((n for n in os.listdir(commits) if n.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        os.remove(f"{commits}/{name}")
    run()
    spark.catalog.refreshTable(wh.holdings_table)
    assert sorted((r.file_nm, r.symbol) for r in wh.holdings().collect()) == [
        ("Elm.29-02-2024.csv", "AAA"), ("Elm.31-01-2024.csv", "AAA"), ("Elm.31-01-2024.csv", "BBB")]
    assert [r.file_nm for r in spark.read.parquet(wh.quarantine_path).collect()] == ["broken.csv"]


def test_csv_reader_path_matches_whole_file_path(spark):
    from fundlake.sources.landing import read_statement_csv

    folder = tempfile.mkdtemp(prefix="landing-")
    # made-up statements: a quoted comma, a quoted line break, CRLF and an escaped quote
    write(folder, "A+B 5%.2023-03-31.csv", HEADER + 'Equities,AAA,"Alpha, Inc",1,1,1,1,1\r\nEquities,BBB,"Beta\nTwo",2,2,2,2,2\r\n')
    write(folder, "Elm.31-01-2024.csv", HEADER + 'Equities,CCC,"say ""hi""",3,3,3,3,3')
    via_csv = sorted(tuple(r) for r in read_statement_csv(spark, folder).collect())
    whole = read_landing_folder(spark, folder)
    rows = L.statement_rows(L.file_checks(L.parsed_files(whole)))
    raw = sorted(
        tuple(r) for r in rows.selectExpr(
            "financial_type", "symbol", "security_name", "sedol_isin", "cast(price as int) || ''",
            "cast(quantity as int) || ''", "cast(realised_p_l as int) || ''", "cast(market_value as int) || ''", "file_nm",
        ).collect()
    )
    assert via_csv == raw
