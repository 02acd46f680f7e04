"""Row filters. All are native predicates, so Spark pushes them into the Parquet scan
(``PushedFilters``) and, on a table partitioned by ``year``, prunes whole directories."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Particulate pollutant codes, exactly as the export writes them.
PARTICULATE_CODES = ("PM2.5", "PM10")


def filter_not_null(df: DataFrame, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """Keep rows where every named column is present."""
    if not columns:
        return df
    return df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns]))


def filter_year_range(df: DataFrame, years: tuple[int, int] | None, column: str = "year") -> DataFrame:
    """Keep an inclusive range of years; ``None`` keeps every row.

    Filters the stored ``year`` column, never ``year(timestamp)``, so partition pruning applies.
    """
    if years is None:
        return df
    lo, hi = years
    return df.where(F.col(column).between(lo, hi))


def filter_pollutants(df: DataFrame, codes: tuple[str, ...] = PARTICULATE_CODES,
                      column: str = "msfl_code") -> DataFrame:
    """Keep lines whose pollutant code equals one of ``codes`` exactly (case and spaces matter)."""
    return df.where(F.col(column).isin(*codes))
