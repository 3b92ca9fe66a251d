"""Embedding vectors as exact whole numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Largest size of a whole-number component; squared distances of 64 of them fit in a long.
LARGEST = 1 << 27


def is_complete(vector: str, width: int | None = None) -> Column:
    """The vector is there, has ``width`` components if that is given, and all are finite."""
    infinite = F.lit(float("inf"))
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double")) < infinite))
    full = F.col(vector).isNotNull() & finite
    return F.coalesce(full if width is None else full & (F.size(vector) == width), F.lit(False))


def whole_numbers(vector: str, scale: int) -> Column:
    """Every component times ``scale``, rounded down; fails if one is over ``LARGEST``."""

    def whole(c: Column) -> Column:
        scaled = F.floor(c.cast("double") * scale)
        return F.when(F.abs(scaled) <= LARGEST, scaled.cast("int")).otherwise(F.raise_error(F.lit("vector component too large")).cast("int"))

    return F.transform(vector, whole)
