"""Landing-folder operators: discover statement files, parse their names,
split their text into records and decide which files may load.

A landing folder is a DataFrame with one row per file:
``file_path``, ``modified_at`` and ``content`` (the whole file text).  On a
cluster it comes from a file-source scan (for example the ``binaryFile`` or
``wholetext`` readers); every step below is a per-row expression, so the
folder is processed without a shuffle (``spread_files`` adds one only when
the listing arrives in fewer partitions than the cluster has cores).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.functions.csv_text import parse_csv_text
from fundlake.functions.text import file_name_of
from fundlake.schema import HOLDINGS_COLUMNS, MONEY, NULL_TOKENS, NUMERIC_COLUMNS, STATEMENT_COLUMNS

# The four statement-name layouts, tried in this order on the whole name:
# <fund>.DD-MM-YYYY<any suffix>, <fund>.DD_MM_YYYY.<ext>,
# <fund>.YYYY-MM-DD.<ext> and <fund>.YYYYMMDD.<ext>.
NAME_LAYOUTS = [
    r"^(.*)\.(\d{2}-\d{2}-\d{4}) *.(.*)",
    r"^(.*)\.(\d{2}_\d{2}_\d{4})\.(.*)",
    r"^(.*)\.(\d{4}-\d{2}-\d{2})\.(.*)",
    r"^(.*)\.(\d{8})\.(.*)",
]
# Funds whose names contain these words write layout 1 month first.
MONTH_FIRST_DASH = ["Zentha", "Orvex"]
# Funds whose names contain this word write layout 2 month first.
MONTH_FIRST_UNDERSCORE = ["Qirra"]

STATEMENT_WIDTH = 8
# A plain number: optional sign, digits with an optional decimal part, at least one digit.
PLAIN_NUMBER = r"^[+-]?[0-9]*(\.[0-9]*)?\z"


def _contains_any(c: Column, words: list[str]) -> Column:
    cond = F.lit(False)
    for w in words:
        cond = cond | F.contains(c, F.lit(w))
    return cond


def file_discovery(landing: DataFrame) -> DataFrame:
    """Files a load considers: names ending in '.csv' (case-sensitive), not recursive.

    Names starting with '_' or '.' and zero-byte files are listed like any
    other.
    """
    named = landing.select(
        "file_path",
        file_name_of(F.col("file_path")).alias("file_nm"),
        F.octet_length("content").cast("bigint").alias("size_bytes"),
        "modified_at",
    )
    return named.where(F.col("file_nm").endswith(".csv"))


def manifest_columns(
    file_nm: Column,
    month_first_dash: list[str] = MONTH_FIRST_DASH,
    month_first_underscore: list[str] = MONTH_FIRST_UNDERSCORE,
) -> Column:
    """struct(fund_nm, raw_date, file_dt, rule) parsed from a statement file name.

    The first layout whose pattern matches wins, whatever the date's
    validity; an impossible date gives NULL file_dt.  Names containing one
    of ``month_first_dash`` (layout 1) or ``month_first_underscore``
    (layout 2) are read month first.
    """
    def grp(i: int, g: int) -> Column:
        return F.regexp_extract(file_nm, NAME_LAYOUTS[i], g)

    def ymd(y: Column, m: Column, d: Column) -> Column:
        return F.try_to_date(F.concat_ws("-", y, m, d), "yyyy-MM-dd")

    def piece(raw: Column, start: int, length: int) -> Column:
        return F.substring(raw, start, length)

    r1, r2, r3, r4 = (grp(i, 2) for i in range(4))
    dash_month_first = _contains_any(file_nm, month_first_dash)
    underscore_month_first = _contains_any(file_nm, month_first_underscore)
    d1 = F.when(
        dash_month_first, ymd(piece(r1, 7, 4), piece(r1, 1, 2), piece(r1, 4, 2))
    ).otherwise(ymd(piece(r1, 7, 4), piece(r1, 4, 2), piece(r1, 1, 2)))
    d2 = F.when(
        underscore_month_first, ymd(piece(r2, 7, 4), piece(r2, 1, 2), piece(r2, 4, 2))
    ).otherwise(ymd(piece(r2, 7, 4), piece(r2, 4, 2), piece(r2, 1, 2)))
    d3 = ymd(piece(r3, 1, 4), piece(r3, 6, 2), piece(r3, 9, 2))
    r4_iso = F.concat_ws("-", piece(r4, 1, 4), piece(r4, 5, 2), piece(r4, 7, 2))
    d4 = F.try_to_date(r4_iso, "yyyy-MM-dd")

    def pick(values: list[Column]) -> Column:
        out = None
        for i, v in enumerate(values):
            cond = file_nm.rlike(NAME_LAYOUTS[i])
            out = F.when(cond, v) if out is None else out.when(cond, v)
        return out

    return F.struct(
        pick([grp(i, 1) for i in range(4)]).alias("fund_nm"),
        pick([r1, r2, r3, r4_iso]).alias("raw_date"),
        pick([d1, d2, d3, d4]).alias("file_dt"),
        pick([F.lit(i + 1) for i in range(4)]).cast("int").alias("rule"),
    )


def file_manifest(landing: DataFrame) -> DataFrame:
    """Fund name, raw date text, statement date and layout number of every file."""
    named = landing.select("file_path", file_name_of(F.col("file_path")).alias("file_nm"))
    return named.select("file_path", "file_nm", manifest_columns(F.col("file_nm")).alias("m")).select(
        "file_path", "file_nm", "m.fund_nm", "m.raw_date", "m.file_dt", "m.rule"
    )


def parsed_files(landing: DataFrame) -> DataFrame:
    """Discovered files with their manifest and their records split into fields.

    Adds ``records`` (array of field arrays, header first) and the manifest
    columns.  This is the shared input of staging, checks and the load.
    """
    named = landing.select(
        "file_path",
        file_name_of(F.col("file_path")).alias("file_nm"),
        F.octet_length("content").cast("bigint").alias("size_bytes"),
        "modified_at",
        "content",
    ).where(F.col("file_nm").endswith(".csv"))
    # The parse runs inside a one-row generator: a generator's output is an
    # optimisation barrier, so filters on checks derived from ``records``
    # cannot be rewritten into copies of the (regex-heavy) parse itself.
    parsed = named.select(
        "*",
        F.inline(F.array(F.struct(
            parse_csv_text(F.col("content")).alias("records"),
            manifest_columns(F.col("file_nm")).alias("m"),
        ))),
    )
    return parsed.select("*", "m.fund_nm", "m.raw_date", "m.file_dt", "m.rule").drop("m")


def statement_raw_staging(parsed: DataFrame) -> DataFrame:
    """One row per CSV record of each file: record number, width and fields 1-8 as text."""
    exploded = parsed.select("file_path", F.posexplode("records").alias("pos", "fields"))
    return exploded.select(
        "file_path",
        (F.col("pos") + 1).cast("bigint").alias("record_no"),
        F.size("fields").cast("int").alias("n_fields"),
        *[F.get(F.col("fields"), i).alias(f"f{i + 1}") for i in range(STATEMENT_WIDTH)],
    )


def _body(records: Column) -> Column:
    """Records after the header."""
    return F.slice(records, 2, F.greatest(F.size(records) - 1, F.lit(0)))


def width_columns(records: Column) -> list[Column]:
    widths = F.transform(records, lambda r: F.size(r))
    later = _body(widths)
    header = F.coalesce(F.get(widths, 0), F.lit(0))
    return [
        header.cast("int").alias("header_fields"),
        F.array_min(later).cast("int").alias("min_fields"),
        F.array_max(later).cast("int").alias("max_fields"),
        (
            (header == STATEMENT_WIDTH)
            & F.forall(later, lambda w: w == STATEMENT_WIDTH)
        ).alias("width_ok"),
    ]


def statement_width_check(parsed: DataFrame) -> DataFrame:
    """Header width and the narrowest and widest later records of each file."""
    return parsed.select("file_path", *width_columns(F.col("records")))


def _bad_number(field: Column) -> Column:
    fits = field.try_cast(MONEY).isNotNull()
    ok = field.isin(*NULL_TOKENS) | (field.rlike(PLAIN_NUMBER) & field.rlike("[0-9]") & fits)
    return ~ok


def has_bad_number(records: Column) -> Column:
    """True when some record after the header holds a text in fields 5-8 that is no number or too large to load."""
    return F.exists(
        _body(records),
        lambda r: F.exists(F.slice(r, 5, 4), _bad_number),
    )


def file_checks(parsed: DataFrame) -> DataFrame:
    """Every discovered file with ``reason``: the first failing check, or NULL when loadable.

    Checks in order: empty content, unrecognised name, impossible date,
    wrong width, non-numeric amount.
    """
    width_ok = width_columns(F.col("records"))[3]
    reason = (
        F.when(F.length("content") == 0, "empty")
        .when(F.col("rule").isNull(), "name")
        .when(F.col("file_dt").isNull(), "date")
        .when(~width_ok, "width")
        .when(has_bad_number(F.col("records")), "number")
    )
    return parsed.withColumn("reason", reason)


def bad_file_quarantine(checked: DataFrame) -> DataFrame:
    """Files that must not load, with the first reason each fails."""
    return checked.where(F.col("reason").isNotNull()).select("file_path", "file_nm", "reason")


def loadable_files(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNull())


def _typed(field: Column, name: str) -> Column:
    value = F.when(~field.isin(*NULL_TOKENS), field)
    if name in NUMERIC_COLUMNS:
        value = value.try_cast(MONEY)
    return value.alias(name)


def statement_rows(checked: DataFrame) -> DataFrame:
    """Holdings rows of every loadable file: one per record after the header.

    NULL tokens become NULL, other text stays as written, amounts are cast
    to decimal(25,10) rounding half up, and fund, file and date come from
    the file name.
    """
    rows = loadable_files(checked).select(
        "fund_nm", "file_nm", "file_dt", F.explode(_body(F.col("records"))).alias("fields")
    )
    return rows.select(
        *[_typed(F.get(F.col("fields"), i), name) for i, name in enumerate(STATEMENT_COLUMNS)],
        "fund_nm",
        "file_nm",
        "file_dt",
    ).select(*HOLDINGS_COLUMNS)


def rows_per_file_audit(checked: DataFrame) -> DataFrame:
    """Rows each loaded file contributes: its records after the header (0 for header-only)."""
    return loadable_files(checked).select(
        "file_nm",
        "fund_nm",
        "file_dt",
        F.greatest(F.size("records") - 1, F.lit(0)).cast("bigint").alias("rows_loaded"),
    )


def load_verification(checked: DataFrame, holdings: DataFrame) -> DataFrame:
    """Whether each loadable file's rows stand in holdings completely and once.

    Expected and held rows are counted together by all their columns, in one
    aggregate.  A file is 'exact', 'absent', 'partial' (rows missing, none
    extra), 'repeated' (every row held the same number of times too often) or
    'altered'.
    """
    files = loadable_files(checked).select("file_nm").distinct()
    one, zero = F.lit(1), F.lit(0)
    expected = statement_rows(checked).withColumns({"expected": one, "held": zero})
    held = holdings.join(files, "file_nm", "left_semi").select(*HOLDINGS_COLUMNS, zero.alias("expected"), one.alias("held"))
    rows = expected.unionByName(held).groupBy(*HOLDINGS_COLUMNS).agg(F.sum("expected").alias("e"), F.sum("held").alias("h"))
    e, h = F.col("e"), F.col("h")
    # how often a row is held for each time it is expected; 0 if that is no whole number
    times = F.when((e > 0) & (h % F.greatest(e, one) == 0), (h / F.greatest(e, one)).cast("long")).otherwise(0)
    sums = rows.groupBy("file_nm").agg(
        F.sum(e).alias("expected_rows"), F.sum(h).alias("held_rows"), F.sum(F.greatest(e - h, zero)).alias("missing_rows"),
        F.sum(F.greatest(h - e, zero)).alias("extra_rows"), F.min(times).alias("least"), F.max(times).alias("most"),
    )
    counts = ["expected_rows", "held_rows", "missing_rows", "extra_rows"]
    status = (
        F.when((F.col("missing_rows") == 0) & (F.col("extra_rows") == 0), "exact")
        .when(F.col("held_rows") == 0, "absent")
        .when(F.col("extra_rows") == 0, "partial")
        .when((F.col("least") == F.col("most")) & (F.col("least") > 1), "repeated")
        .otherwise("altered")
    )
    return files.join(sums, "file_nm", "left").fillna(0, counts).select("file_nm", *counts, status.alias("status"))


def late_statement_files(checked: DataFrame, max_lag_days: int = 31) -> DataFrame:
    """Loaded files that arrived more than ``max_lag_days`` after their statement date."""
    lag = F.datediff(F.to_date("modified_at"), F.col("file_dt"))
    return (
        loadable_files(checked)
        .select("file_nm", "fund_nm", "file_dt", "modified_at", lag.cast("int").alias("lag_days"))
        .where(F.col("lag_days") > max_lag_days)
    )


def spread_files(landing: DataFrame) -> DataFrame:
    """Spread a landing listing that arrives in fewer partitions than the cluster has cores.

    Each file is parsed on its own, so a listing read as one or two
    partitions (a single Parquet row group, say) would parse every file in
    one task.  Hashing the rows on file_path over the default parallelism
    adds one shuffle of the raw text only in that case; a listing that is
    already well split is returned unchanged.
    """
    if landing.isStreaming:
        return landing
    cores = landing.sparkSession.sparkContext.defaultParallelism
    if landing.rdd.getNumPartitions() >= cores:
        return landing
    return landing.repartition(cores, "file_path")
