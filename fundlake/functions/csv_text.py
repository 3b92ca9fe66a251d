"""Split CSV text held in a string column into records and fields.

Statement files arrive whole, one file per row, so parsing is a per-row
expression: regular-expression tokenising plus higher-order array
functions, all inside the JVM and free of shuffles.

Rules: records end at LF or CRLF outside double quotes; a final line break
ends the last record without adding an empty one; fields end at commas
outside quotes; a quoted field loses its quotes and '""' inside becomes '"'.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# One piece of a record body: a quoted span (which may hold commas and line
# breaks), a quoted span left open up to the end of the text, a run of
# ordinary characters, or a carriage return not followed by a line feed.
_BODY = r'(?:"[^"]*+"|"[^"]*+\z|[^"\r\n]++|\r(?!\n))'
# A record is a (possibly empty) body ended by a line break, or a non-empty
# body ended by the end of the text.
RECORD_PATTERN = _BODY + r"*+(?:\r?\n)|" + _BODY + r"++\z"
# A field followed by the comma that ends it (a comma is appended to the record);
# quoted spans may stand anywhere in it.
FIELD_PATTERN = r'((?:"[^"]*+"|[^",]++)*+|[^,]*+),'
_TERMINATOR = r"\r?\n\z"


def split_records(text: Column) -> Column:
    """array<string>: the records of a CSV text, without their line breaks."""
    raw = F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 0)
    return F.transform(raw, lambda r: F.regexp_replace(r, _TERMINATOR, ""))


def unquote(field: Column) -> Column:
    """Remove enclosing double quotes and turn doubled quotes into one."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def split_fields(record: Column) -> Column:
    """array<string>: the unquoted fields of one record.

    Records without a double quote, the common case, take a plain split on
    commas; the others are tokenised field by field.
    """
    quoted = F.transform(
        F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(FIELD_PATTERN), 1), unquote
    )
    return F.when(F.contains(record, F.lit('"')), quoted).otherwise(F.split(record, ",", -1))


def parse_csv_text(text: Column) -> Column:
    """array<array<string>>: every record of the text split into its fields."""
    return F.transform(split_records(text), split_fields)
