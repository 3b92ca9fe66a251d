"""How many tasks a table is dealt over."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame


def tasks_for(rows: DataFrame, rows_together: int) -> int:
    """Number of tasks that leaves each about ``rows_together`` rows; it grows with the table."""
    return max(1, math.ceil(rows.count() / rows_together))
