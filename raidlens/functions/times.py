"""Time helpers. Event times are wall-clock times read as UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def second_of(ts: Column) -> Column:
    """The one-second bucket of ``ts``: the time with its fraction dropped."""
    return F.date_trunc("second", ts)
