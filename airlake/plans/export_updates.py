"""Bringing stored measurements up to date with a newer full export."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlake.operators.curation import MEASUREMENT
from airlake.sinks.measurements import month_of, read_measurements, replace_months
from airlake.sources.lake import checkpointed

log = logging.getLogger(__name__)

#: What identifies a measurement; the export may give several concentrations for one.
IDENTITY = MEASUREMENT[:-1]
EARLIER, NEWER = 1, 2


@dataclass
class ExportUpdate:
    """Changed measurements, and how many were added, removed and revised."""
    changes: DataFrame
    added: int
    removed: int
    revised: int


def export_changes(earlier: DataFrame, newer: DataFrame) -> DataFrame:
    """Measurements whose concentrations differ between two exports, with ``change``: added, removed or revised.

    Each concentration is marked with the exports that have it, then each measurement by the marks of its concentrations.
    Both steps share one shuffle and one sort. NULL end times are equal, and repeated rows don't matter.
    """
    sides = earlier.select(*MEASUREMENT, F.lit(EARLIER).alias("side")).unionByName(newer.select(*MEASUREMENT, F.lit(NEWER).alias("side")))
    # The start time comes first, since it tells most rows apart and so makes sorting cheap.
    measured = Window.partitionBy("med_fecha_inicio", *[c for c in IDENTITY if c != "med_fecha_inicio"]).orderBy("concentracion")
    same_value = measured.rangeBetween(Window.currentRow, Window.currentRow)
    all_values = measured.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    values = sides.select(*IDENTITY, "concentracion", F.bit_or("side").over(same_value).alias("sides"))
    found = values.select(*IDENTITY, F.bit_or("sides").over(all_values).alias("sides"), F.min("sides").over(all_values).alias("least"),
                          F.row_number().over(measured).alias("nth")).filter((F.col("nth") == 1) & (F.col("least") < EARLIER + NEWER))
    return found.select(*IDENTITY, F.when(F.col("sides") == NEWER, "added").when(F.col("sides") == EARLIER, "removed").otherwise("revised").alias("change"))


def merge_new_export(spark: SparkSession, newer: DataFrame, path: str) -> ExportUpdate:
    """Make the measurements stored at ``path`` those of ``newer``, and tell what changed.

    Files of months without changes stay as they are. A merge that stops midway can be run again: months that it has
    already replaced then show no change.
    """
    newer = checkpointed(newer)
    changes = checkpointed(export_changes(read_measurements(spark, path), newer))
    months = [r.month for r in changes.select(month_of().alias("month")).distinct().collect()]  # calendar months, so their number is bounded
    if months:
        replace_months(newer, months, path)
    counts = {r.change: r["count"] for r in changes.groupBy("change").count().collect()}
    update = ExportUpdate(changes, *(counts.get(c, 0) for c in ("added", "removed", "revised")))
    log.info("export: %d measurements added, %d removed, %d revised in %d months", update.added, update.removed, update.revised, len(months))
    return update
