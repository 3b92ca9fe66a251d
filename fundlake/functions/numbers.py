"""Numeric helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def positive_part(x: Column) -> Column:
    """x when it is above zero, else 0 (NULL gives 0)."""
    return F.when(x > 0, x).otherwise(F.lit(0))


def negative_part(x: Column) -> Column:
    """x when it is below zero, else 0 (NULL gives 0)."""
    return F.when(x < 0, x).otherwise(F.lit(0))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den in double; NULL when either is NULL or den is 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def rounded_diff(price: Column, reference: Column, scale: int = 5) -> Column:
    """price - reference in double, rounded half-up to ``scale`` places."""
    return F.round(price.cast("double") - reference.cast("double"), scale)
