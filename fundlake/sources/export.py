"""CSV export of report DataFrames."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlake.sources.storage import create_marker, names_in, newest_version

#: Marks a folder of exports; no other folder is written to.
MARKER = "_fundlake_export"


def _as_text(df: DataFrame) -> DataFrame:
    """Decimals in plain notation at their own scale, other fractions with 10 places, dates as YYYY-MM-DD, all as text."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = c.cast(T.DecimalType(38, 10)).cast("string")
        else:
            c = c.cast("string")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def export_csv(df: DataFrame, path: str, single_file: bool = True, ordered: bool = False) -> None:
    """Write a report as CSV with a header, as the newest export in the folder ``path``.

    Every export is a new numbered folder in ``path``, and counts from the
    moment it is complete; :func:`latest_export` gives it.  So any application
    replaces the exports of others, and readers never see half of one.  Older
    exports stay until someone removes them.  A folder with other content is
    left alone, and exporting to it fails.

    Text is quoted only when it holds a comma, quote or line break (quotes
    doubled), NULL is an empty field and no white space is trimmed.  Reports
    hold one row per fund and date, so one output file is the default; pass
    ``single_file=False`` to keep the report's own partitioning.  An
    ``ordered`` report is merged into one file in its sort order; otherwise
    the rows are moved to the single writer by a shuffle, so the stages that
    compute the report keep their parallelism.
    """
    out = _as_text(df)
    if single_file:
        out = out.coalesce(1) if ordered else out.repartition(1)
    spark = df.sparkSession
    there = names_in(spark, path)
    if there and MARKER not in there:
        raise FileExistsError(f"{path} holds something other than exports")
    create_marker(spark, f"{path}/{MARKER}")
    number = 1 + max((int(n[1:].split("-")[0]) for n in there if n.startswith("v")), default=0)
    (
        out.write.mode("errorifexists")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("lineSep", "\n")
        .csv(f"{path}/v{number:08d}-{uuid.uuid4().hex[:8]}")
    )


def latest_export(spark: SparkSession, path: str) -> str:
    """The folder with the CSV files of the newest complete export."""
    latest = newest_version(spark, path)
    if latest is None:
        raise FileNotFoundError(f"no export in {path}")
    return latest


def read_exported_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read the newest export in ``path`` back as text columns; empty fields come back as NULL."""
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(latest_export(spark, path))
    )
