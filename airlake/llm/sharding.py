"""Dealing documents out to shards of nearly equal size.

Documents are put in the order of a key, by default a hash of the text, so that copies lie together and
everything else is mixed. A sample in which large documents are likelier gives the bounds of key ranges that
hold about the same number of bytes. A range that turns out overfull, because one key has too many
documents, is subdivided. Prefix sums over the ranges then give every document its place in the whole order,
and the shards are cut from that order at equal distances in bytes.

No step needs more than one range in one task, and only bounds come to the driver: one for each range
and shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlake.llm.common import written

#: Bytes that a document takes up besides its text.
ROW_BYTES = 8
RANGES_PER_SHARD, RANGE_BYTES = 4, 64 << 20
#: Documents sampled for each range.
SAMPLED = 50
#: A range is overfull with so many times the average number of bytes.
OVERFULL = 2


def _array(values: DataFrame, order: str, value: str) -> Column:
    """One column of a small table, in order, as a constant array."""
    kind = f"array<{values.schema[value].dataType.simpleString()}>"
    row = values.agg(F.to_json(F.transform(F.array_sort(F.collect_list(F.struct(order, F.col(value).alias("_value")))),
                                           lambda x: x["_value"]))).first()
    return F.from_json(F.lit(row[0] or "[]"), kind)


def _reached(bounds: Column, value: Column, most: int) -> Column:
    """How many of at most ``most`` sorted bounds are no greater than the value, by bisection."""
    steps = F.array(*[F.lit(1 << s) for s in range(most.bit_length() - 1, -1, -1)])
    return F.aggregate(steps, F.lit(0), lambda n, step: F.when(F.get(bounds, n + step - 1) <= value, n + step).otherwise(n))


def _every(counted: DataFrame, size: int) -> DataFrame:
    """A row for each ``at`` from 0 to ``size`` - 1, with zeros where nothing was counted."""
    return counted.sparkSession.range(size).select(F.col("id").alias("at")).join(counted, "at", "left").fillna(0)


def _range_bounds(keyed: DataFrame, total: int, ranges: int) -> DataFrame:
    """Keys that cut a sample weighted by size into so many equal parts."""
    share = F.col("_size") * F.lit(float(ranges * SAMPLED)) / F.lit(float(total))
    drawn = F.pmod(F.xxhash64(F.lit(13), "_tie"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    weight = F.greatest(share, F.lit(1.0))  # a large document is surely drawn, and counts as what it is
    sample = keyed.filter(drawn < share).select("_key", weight.alias("weight"))
    behind = F.sum("weight").over(Window.orderBy("_key", "weight").rowsBetween(Window.unboundedPreceding, -1))
    parts = sample.select("_key", F.floor(F.coalesce(behind, F.lit(0.0)) / SAMPLED).alias("part"))
    return parts.groupBy("part").agg(F.min("_key").alias("bound")).filter("part > 0").select("bound").distinct()


def shard_documents(documents: DataFrame, shards: int, key: Column | None = None) -> DataFrame:
    """The documents with size (bytes of the text and ``ROW_BYTES``), shard and slot, their place in it.

    Shards differ by no more than the documents at their ends. Slots count from 0 without a gap. ``key``, a
    number or a string, gives the order; null keys come first. Null texts have no bytes. Rows that repeat both
    doc_id and text count each and may swap places. A shard can stay empty where one document is larger
    than a shard or documents are few. Columns of the input named like the new ones are replaced.
    """
    key = F.xxhash64("text") if key is None else key
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + ROW_BYTES
    keyed_documents = documents.withColumns({"_key": key, "_tie": F.xxhash64("doc_id", "text"), "_size": size})
    keyed = written(keyed_documents.select("_key", "_tie", "_size"))
    total = keyed.agg(F.sum("_size")).first()[0] or 1
    ranges = max(RANGES_PER_SHARD * shards, total // RANGE_BYTES)

    up_to_here = Window.orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    bounds = _array(_range_bounds(keyed, total, ranges), "bound", "bound")
    in_range = F.coalesce(_reached(bounds, F.col("_key"), 2 * ranges), F.lit(0))
    average = total / ranges
    parts = _every(keyed.groupBy(in_range.alias("at")).agg(F.sum("_size").alias("bytes")), 2 * ranges + 1).select(
        "at", F.when(F.col("bytes") > OVERFULL * average, F.ceil(F.col("bytes") / average)).otherwise(1).alias("parts"))
    parts = parts.withColumn("first", F.sum("parts").over(up_to_here) - F.col("parts"))
    group = F.get(_array(parts, "at", "first"), in_range) + F.pmod("_tie", F.get(_array(parts, "at", "parts"), in_range))

    groups = keyed.groupBy(group.alias("at")).agg(F.count("*").alias("rows"), F.sum("_size").alias("bytes"))
    groups = _every(groups, parts.agg(F.sum("parts")).first()[0])
    groups = written(groups.select("at", "rows", "bytes", (F.sum("rows").over(up_to_here) - F.col("rows")).alias("rows_before"),
                                   (F.sum("bytes").over(up_to_here) - F.col("bytes")).alias("bytes_before")))
    rows_before, bytes_before = (F.get(_array(groups, "at", c), F.col("_group")) for c in ("rows_before", "bytes_before"))

    def shard_at(byte: Column) -> Column:
        return F.least(F.floor(byte / F.lit(total / shards)), F.lit(shards - 1)).cast("int")

    # Only groups that lie across the end of a shard are looked at row by row.
    groups = groups.withColumn("shard", shard_at(F.col("bytes_before"))).withColumn(
        "cut", F.col("shard") < shard_at(F.col("bytes_before") + F.col("bytes")))
    inside = Window.partitionBy("_group").orderBy("_key", "_tie").rowsBetween(Window.unboundedPreceding, 0)
    rows = keyed.withColumn("_group", group).filter(F.get(_array(groups, "at", "cut"), F.col("_group"))).select(
        shard_at(bytes_before + F.sum("_size").over(inside) - F.col("_size") / 2).alias("shard"),
        (rows_before + F.count("*").over(inside) - 1).alias("row"))
    firsts = written(groups.filter("rows > 0 and not cut").select("shard", F.col("rows_before").alias("row")).unionByName(rows)
                     .groupBy("shard").agg(F.min("row").alias("row")))

    number = F.row_number().over(Window.partitionBy("_group").orderBy("_key", "_tie"))
    starts = _array(firsts, "row", "row")
    found = (keyed_documents.withColumn("_group", group).withColumn("_row", number - 1 + rows_before)
             .withColumn("_at", _reached(starts, F.col("_row"), shards) - 1))
    own = [c for c in documents.columns if c not in ("size", "shard", "slot")]
    return found.select(*own, F.col("_size").alias("size"), F.get(_array(firsts, "row", "shard"), F.col("_at")).alias("shard"),
                        (F.col("_row") - F.get(starts, F.col("_at"))).alias("slot"))


def write_shards(documents: DataFrame, folder: str, shards: int, key: Column | None = None) -> None:
    """Write the documents as Parquet, with a folder ``shard=N`` for each shard and the rows in slot order."""
    shard_documents(documents, shards, key).sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)


def read_shards(documents: DataFrame, folder: str) -> DataFrame:
    """All shards in ``folder``, with the columns that ``write_shards`` gave to ``documents``."""
    own = [f"{f.name} {f.dataType.simpleString()}" for f in documents.schema if f.name not in ("size", "shard", "slot")]
    return documents.sparkSession.read.schema(", ".join([*own, "size bigint", "slot bigint", "shard int"])).parquet(folder)
