"""Read a landing folder of statement files as one row per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlake.schema import STATEMENT_COLUMNS
from fundlake.sources.landing_folder import LandingFolder

# The fixed schema of Spark's binaryFile source.
BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("modificationTime", T.TimestampType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("content", T.BinaryType(), True),
])


def read_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """file_path, modified_at (UTC) and content (UTF-8 text) of every file directly in ``folder``.

    Hidden and empty files are included.  ``folder`` is a path that all
    executors reach, or a URI that Arrow's file systems know.
    """
    spark.dataSource.register(LandingFolder)
    return spark.read.format(LandingFolder.name()).load(folder)


def _landing_columns(raw: DataFrame) -> DataFrame:
    """file_path, modified_at (UTC wall clock, whatever the session time zone) and UTF-8 text."""
    session_tz = raw.sparkSession.conf.get("spark.sql.session.timeZone")
    modified = F.convert_timezone(F.lit(session_tz), F.lit("UTC"), F.col("modificationTime").cast("timestamp_ntz"))
    return raw.select(
        F.regexp_replace(F.col("path"), r"^file:", "").alias("file_path"),
        modified.alias("modified_at"),
        F.decode(F.col("content"), "UTF-8").alias("content"),
    )


def read_landing_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream: each new file arrives once, oldest first.

    The file source tracks the files it has seen in its checkpoint, so a
    restarted query neither skips nor repeats a file.
    """
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _landing_columns(reader.load(folder))


def read_statement_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Statement records of a folder through Spark's CSV reader, for files too large to hold whole.

    One task reads a file, record by record instead of into one row.  Header lines are dropped, fields 1-8 are read as text by position
    (quoted commas and line breaks handled, ``""`` as an escaped quote) and
    every record carries ``file_nm``, the decoded base name of its file.
    Width and number checks still belong to the per-file path; use this
    reader for folders that have passed them.
    """
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in STATEMENT_COLUMNS])
    rows = (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("pathGlobFilter", "*.csv")
        .csv(folder)
    )
    # file names in the metadata column are URL-encoded; keep '+' literal
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    # multi-line parsing ends records at LF, so CRLF files leave a CR on the last field
    last = STATEMENT_COLUMNS[-1]
    cols = [F.regexp_replace(F.col(c), "\r$", "").alias(c) if c == last else F.col(c) for c in STATEMENT_COLUMNS]
    return rows.select(*cols, name.alias("file_nm"))
