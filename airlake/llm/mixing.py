"""Mixing sources by temperature.

A source with share p of the tokens gets a weight in proportion to p ** exponent: 1 keeps the
natural shares, 0 makes all sources equal. The exponent is searched for, so that the mixture
reaches a target entropy without repeating any source too often. Each source is cut into blocks,
which are permuted and taken until the source's token budget is spent, epoch after epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake.llm.common import WORD, whole_text, written

BLOCKS = 256
#: Each pass over the source totals narrows the exponent to one of so many parts.
SECTIONS = 16
PASSES = 6
OWN = ["_mix_source", "_mix_tokens", "_mix_block", "_mix_epochs", "_mix_part"]


def mixing_exponent(totals: DataFrame, budget: float, entropy_share: float, max_repeats: float) -> float:
    """Largest exponent in 0..1 that reaches the entropy, raised where a source would repeat too often.

    ``totals`` has one row for each source, with its ``tokens``. ``entropy_share`` is the target
    entropy as a share of the greatest possible one. Both entropy and repetition fall as the
    exponent grows, so either limit is found by narrowing an interval.
    """
    def narrowed(met: str) -> float:
        low, high = 0.0, 1.0
        for _ in range(PASSES):
            points = [low + (high - low) * i / SECTIONS for i in range(SECTIONS + 1)]
            sums = []
            for i, e in enumerate(points):
                power = F.pow("tokens", F.lit(e))
                sums += [F.sum(power).alias(f"z{i}"), F.sum(power * F.ln("tokens")).alias(f"l{i}"),
                         F.max(F.pow("tokens", F.lit(e - 1))).alias(f"m{i}")]
            s = totals.agg(F.ln(F.count("*")).alias("most"), *sums)
            entropy = [F.ln(f"z{i}") - F.lit(e) * F.col(f"l{i}") / F.col(f"z{i}") for i, e in enumerate(points)]
            repeats = [F.lit(budget) * F.col(f"m{i}") / F.col(f"z{i}") for i in range(len(points))]
            row = s.select("most", F.array(entropy).alias("entropy"), F.array(repeats).alias("repeats")).first()
            if met == "entropy":  # the last point that still has it
                kept = [i for i, h in enumerate(row.entropy) if h >= entropy_share * row.most - 1e-12]
                i = min(max(kept, default=0), SECTIONS - 1)
                if len(kept) == len(points):
                    return high
            else:  # the first point that keeps to the limit
                kept = [i for i, r in enumerate(row.repeats) if r <= max_repeats + 1e-12]
                i = max(min(kept, default=SECTIONS) - 1, 0)
                if len(kept) == len(points):
                    return low
            low, high = points[i], points[i + 1]
        return low if met == "entropy" else high

    return max(narrowed("entropy"), narrowed("repeats"))


def mix_sources(documents: DataFrame, entropy_share: float = 0.97, max_repeats: float = 4.0,
                budget: float | None = None, blocks: int = BLOCKS, seed: int = 0) -> DataFrame:
    """Draw a mixture of the sources with a budget of tokens (words; by default as many as there are).

    Returns the drawn documents with all their columns and two more (replaced, if the input has
    them): epoch, from 1 on, and block_order, the place of the document's block in its source's
    permutation. A document appears once for each epoch that reaches it. A source's tokens differ
    from its budget by about a document. Null is a source of its own. Documents without words
    weigh nothing and are left out; without any words the result is empty. Repeated rows are drawn
    together.
    """
    source = F.struct(F.col("source").isNull().alias("none"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("name"))
    place = F.xxhash64(F.lit(seed), "doc_id", "text")
    counted = (documents.withColumn("_mix_source", source)
               .withColumn("_mix_tokens", F.regexp_count(whole_text(), F.lit(WORD)).cast("double"))
               .withColumn("_mix_block", F.pmod(place, F.lit(blocks)))
               .filter("_mix_tokens > 0"))
    sizes = written(counted.groupBy("_mix_source", "_mix_block").agg(F.sum("_mix_tokens").alias("size")))
    totals = written(sizes.groupBy("_mix_source").agg(F.sum("size").alias("tokens")))
    all_tokens = totals.agg(F.sum("tokens")).first()[0] or 0.0
    budget = all_tokens if budget is None else budget
    exponent = mixing_exponent(totals, budget, entropy_share, max_repeats) if all_tokens else 1.0
    weight = F.pow("tokens", F.lit(exponent))
    norm = totals.agg(F.sum(weight)).first()[0] or 1.0
    # Blocks lie end to end in permuted order; the budget covers whole epochs and part of the last.
    plan = written(sizes.join(totals.withColumn("repeats", F.lit(budget / norm) * weight / F.col("tokens")), "_mix_source")
                   .selectExpr("*", f"row_number() over (partition by _mix_source order by xxhash64({seed}, _mix_source, _mix_block)) as block_order",
                               f"sum(size) over (partition by _mix_source order by xxhash64({seed}, _mix_source, _mix_block)) as reach")
                   .withColumn("_mix_epochs", F.floor("repeats"))
                   .withColumn("_mix_part", (F.col("repeats") - F.floor("repeats")) * F.col("tokens") - F.col("reach") + F.col("size"))
                   .select("_mix_source", "_mix_block", "block_order", "_mix_epochs",
                           (F.col("_mix_part") / F.col("size")).alias("_mix_part")))
    # Within the block where the budget ends, a second hash decides.
    chance = F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id", "text"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    copies = F.col("_mix_epochs") + F.when(chance < F.col("_mix_part"), 1).otherwise(0)
    return (counted.drop("epoch", "block_order").join(plan, ["_mix_source", "_mix_block"])
            .withColumn("_mix_epochs", copies).filter("_mix_epochs > 0")
            .withColumn("epoch", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_mix_epochs"))))
            .drop(*OWN))
