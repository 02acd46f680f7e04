"""Sorting and top-k.

``top_k`` keeps ``orderBy`` directly before ``limit`` so Spark plans a ``TakeOrderedAndProject``:
each partition keeps its own k best rows and only k x partitions rows reach the final merge,
with no full shuffle sort. Group keys always follow the metric, so ties resolve the same way
on every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _key(name: str, descending: bool) -> Column:
    return F.col(name).desc() if descending else F.col(name).asc()


def sort_results(df: DataFrame, keys: list[str], descending: list[str] | None = None) -> DataFrame:
    """Total sort on ``keys`` (ascending, NULL first) except those named in ``descending``.

    A global sort is a range-partitioned shuffle: Spark samples the keys, so a hot key value
    lands in one range but every other key spreads evenly.
    """
    desc = set(descending or [])
    return df.orderBy(*[_key(k, k in desc) for k in keys])


def top_k(df: DataFrame, metric: str, k: int, tie_keys: list[str] | None = None,
          ascending: bool = False, nulls_last: bool = True) -> DataFrame:
    """Global top ``k`` rows by ``metric`` (highest first by default), ties by ``tie_keys`` ascending."""
    m = F.col(metric)
    if ascending:
        first = m.asc_nulls_last() if nulls_last else m.asc_nulls_first()
    else:
        first = m.desc_nulls_last() if nulls_last else m.desc_nulls_first()
    return df.orderBy(first, *[F.col(t).asc() for t in (tie_keys or [])]).limit(k)
