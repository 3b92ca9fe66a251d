"""Text normalisation expressions."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower-case characters that Unicode case folding changes further, such as sharp s and final sigma.
_FOLDED = {c: c.casefold() for c in map(chr, range(sys.maxunicode + 1)) if c == c.lower() != c.casefold()}
_TO_ONE = {c: f for c, f in _FOLDED.items() if len(f) == 1}
_TO_MORE = {c: f for c, f in _FOLDED.items() if len(f) > 1}


def casefold(c: Column) -> Column:
    """Unicode case folding, as Python's ``str.casefold`` does it."""
    out = F.translate(F.lower(c), "".join(_TO_ONE), "".join(_TO_ONE.values()))
    longer = F.create_map(*[F.lit(x) for pair in _TO_MORE.items() for x in pair])
    letters = F.regexp_extract_all(out, F.lit("(?s)(.)"), F.lit(1))
    folded = F.array_join(F.transform(letters, lambda x: F.coalesce(F.try_element_at(longer, x), x)), "")
    return F.when(out.rlike(f"[{''.join(_TO_MORE)}]"), folded).otherwise(out)


def squash_spaces(c: Column) -> Column:
    """Trim Unicode white space at both ends and turn inner runs into one space."""
    return F.regexp_replace(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""), r"(?U)\s+", " ")


def loose_key(c: Column) -> Column:
    """Trimmed, space-collapsed, case-folded text for tolerant comparisons."""
    return casefold(squash_spaces(c))


def file_name_of(path: Column) -> Column:
    """The part of a path after its last '/'."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def is_null_token(c: Column, tokens: list[str]) -> Column:
    """True when the text is one of the missing-value tokens."""
    return c.isin(*tokens)
