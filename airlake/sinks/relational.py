"""The relational copy of the clean measurements: load it, and copy it back to the lake.

Spark's JDBC source and sink do the I/O. Rows are typed to the table's fixed widths before the
write (a value that does not fit its DECIMAL becomes NULL in that cell rather than failing the
batch), appended in batches of ``batch_size`` statements per commit, one connection per task.
The export reads the table in ``n_partitions`` parallel id ranges, each a separate query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.schemas import MEASUREMENT_COLUMNS

# Column types of the relational table (its id is a positive BIGINT, distinct per row).
DECIMAL_TYPES = {
    "med_concentracion_estandar": "DECIMAL(15,4)",
    "latitud": "DECIMAL(12,6)",
    "longitud": "DECIMAL(12,6)",
    "altitud": "DECIMAL(10,2)",
}
TEXT_WIDTH = 255
LONG_TEXT_WIDTH = 1000
LONG_TEXT = {"nombre_est", "nombre_fgda"}


def relational_rows(clean: DataFrame, last_id: int = 0) -> DataFrame:
    """Clean measurement rows typed for the relational table, with a surrogate ``id``.

    Ids follow ``last_id``, the highest one stored so far: distinct and positive, and stable when
    ``clean`` comes from a file scan without a shuffle, so a retried task gives the same ids.
    """
    cols = [F.monotonically_increasing_id() + F.lit(last_id + 1)]
    for c in MEASUREMENT_COLUMNS:
        if c in DECIMAL_TYPES:
            cols.append(F.col(c).try_cast(DECIMAL_TYPES[c].lower()).alias(c))
        elif c == "duracion":
            cols.append(F.col(c).try_cast("int").alias(c))
        else:
            cols.append(F.col(c).alias(c))
    return clean.select(cols[0].alias("id"), *cols[1:])


def column_types() -> str:
    """``createTableColumnTypes`` for the table Spark creates when it is absent."""
    types = ["id BIGINT"]
    for c in MEASUREMENT_COLUMNS:
        if c in DECIMAL_TYPES:
            types.append(f"{c} {DECIMAL_TYPES[c]}")
        elif c == "duracion":
            types.append(f"{c} INT")
        elif c.startswith("med_fecha"):
            continue
        else:
            types.append(f"{c} VARCHAR({LONG_TEXT_WIDTH if c in LONG_TEXT else TEXT_WIDTH})")
    return ", ".join(types)


def sink_jdbc_append(rows: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                     batch_size: int = 50_000, n_connections: int | None = None) -> None:
    """Create ``table`` if absent and append ``rows`` (from ``relational_rows``) in committed batches.

    ``n_connections`` bounds the concurrent writers (partitions) the database sees.
    """
    out = rows.repartition(n_connections) if n_connections else rows
    (out.write.mode("append").option("batchsize", batch_size)
     .option("createTableColumnTypes", column_types())
     .jdbc(url, table, properties=properties or {}))


def scan_jdbc_export(spark: SparkSession, url: str, table: str, lower_id: int, upper_id: int,
                     n_partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` in ``n_partitions`` parallel ranges of ``id`` (bounds only split the range)."""
    return spark.read.jdbc(url, table, column="id", lowerBound=lower_id, upperBound=upper_id,
                           numPartitions=n_partitions, properties=properties or {})


def relational_roundtrip(spark: SparkSession, clean: DataFrame, url: str, table: str,
                         lake_path: str, n_partitions: int = 8,
                         properties: dict[str, str] | None = None) -> DataFrame:
    """Load ``clean`` into the relational table, then copy the table to ``lake_path`` as Parquet."""
    sink_jdbc_append(relational_rows(clean), url, table, properties)
    bounds = spark.read.jdbc(url, f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {table}) b",
                             properties=properties or {}).first()
    lo, hi = (bounds[0] or 1), (bounds[1] or 1)
    scan_jdbc_export(spark, url, table, lo, hi, n_partitions, properties) \
        .write.mode("overwrite").parquet(lake_path)
    return spark.read.parquet(lake_path)
