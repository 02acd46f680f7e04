import math
from collections import Counter

from pyspark.sql import functions as F

from airlake.llm.mixing import mix_sources, mixing_exponent


def words(rows):
    sums = Counter()
    for r in rows:
        sums[r.source] += len((r.text or "").split())
    return sums


def entropy_share(sums):
    total = sum(sums.values())
    return -sum(n / total * math.log(n / total) for n in sums.values()) / math.log(len(sums))


def test_exponent_meets_entropy_or_repetition(spark):
    sizes = [90_000, 6000, 3000, 1000]
    totals = spark.createDataFrame([(float(n),) for n in sizes], "tokens double")
    exponent = mixing_exponent(totals, 1e5, 0.8, 1e9)
    weights = {i: n**exponent for i, n in enumerate(sizes)}
    assert abs(entropy_share(weights) - 0.8) < 1e-3
    limited = mixing_exponent(totals, 1e5, 0.8, 3.0)
    share = 1000**limited / sum(n**limited for n in sizes)
    assert limited > exponent and abs(1e5 * share / 1000 - 3.0) < 1e-2
    assert mixing_exponent(totals, 1e5, 0.1, 1e9) == 1.0


def test_sources_get_their_budgets_in_whole_epochs(documents, prose):
    rows = [(i, prose(50, i), "big") for i in range(900)] + [(1000 + i, prose(50, i), "small") for i in range(80)] + [(2000 + i, prose(50, i), None) for i in range(40)]
    found = mix_sources(documents(rows), entropy_share=0.9, max_repeats=5.0).collect()
    sums = words(found)
    assert abs(sum(sums.values()) - 50 * 1020) < 0.03 * 50 * 1020
    assert abs(entropy_share(sums) - 0.9) < 0.03 or max(sums["small"] / 4000, sums[None] / 2000) > 4.7
    seen = Counter((r.doc_id, r.epoch) for r in found)
    assert max(seen.values()) == 1
    for source, ids in (("small", range(1000, 1080)), (None, range(2000, 2040))):
        epochs = max(r.epoch for r in found if r.source == source)
        assert epochs > 1 and all((i, e) in seen for i in ids for e in range(1, epochs))  # only the last is partial


def test_odd_rows(documents):
    docs = documents([(1, None, "a"), (2, "", "a"), (3, "one two", None), (3, "one two", None), (None, "x y", "")]).withColumn("epoch", F.lit("old"))
    found = mix_sources(docs).collect()
    assert {r.doc_id for r in found} <= {3, None} and all(isinstance(r.epoch, int) for r in found)
    assert mix_sources(documents([])).count() == 0 and mix_sources(documents([(1, None)])).count() == 0
