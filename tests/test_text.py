"""Text normalisation against Python's own case folding and white-space rules."""

import pytest

from fundlake.functions.text import casefold, squash_spaces
from fundlake.operators.quality import fund_name_key


# Made-up fund names with odd spacing, case and Unicode letters.
NAMES = [
    "rpt-Oak  Growth ", "RPT-oak growth", " Oak Growth", "Straße Fund", "STRASSE FUND",
    "ﬁne Capital", "Σίσυφος", "µ Fund", "rpt-rpt-Elm", "Elm\tValue\n",
]


@pytest.mark.parametrize("name", NAMES)
def test_casefold_and_spaces_match_python(spark, name):
    row = spark.createDataFrame([(name,)], "n string").select(
        casefold("n").alias("f"), squash_spaces("n").alias("s"), fund_name_key("n").alias("k")
    ).first()
    assert row.f == name.casefold()
    assert row.s == " ".join(name.split())
    stripped = name[4:] if name.lower().startswith("rpt-") else name
    assert row.k == " ".join(stripped.split()).casefold()


def test_casefold_matches_python_for_every_letter_that_folds(spark):
    letters = [chr(i) for i in range(0x110000) if chr(i).casefold() != chr(i)]
    rows = spark.createDataFrame([(f"a{c}b",) for c in letters], "n string").select("n", casefold("n").alias("f")).collect()
    assert [r.n for r in rows if r.f != r.n.casefold()] == []
