"""Aggregates that Spark's own functions leave open at the edges."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def correlation(x: Column | str, y: Column | str) -> Column:
    """Pearson correlation, never outside -1 and 1; NULL if either value is always the same or there is none."""
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(varies, F.greatest(F.least(r, F.lit(1.0)), F.lit(-1.0)))


def exact_mean(x: Column | str) -> Column:
    """Mean of numbers of at most 10 decimals, added up without rounding, so that the order of rows never shows."""
    return F.avg((F.col(x) if isinstance(x, str) else x).cast("decimal(28,10)")).cast("double")
