import random
import re

import numpy as np
import xxhash

from airlake.llm.common import connected_components
from airlake.llm.simhash import close_pairs, fingerprint, near_duplicates


def plain_fingerprint(text):
    """The definition, bit by bit."""
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(fingerprints):
    """Component of each (id, fingerprint) by checking all pairs."""
    label = {i: i for i, _ in fingerprints}
    changed = True
    while changed:
        changed = False
        for i, a in fingerprints:
            for j, b in fingerprints:
                if (a ^ b).bit_count() <= 3 and label[i] > label[j]:
                    label[i], changed = label[j], True
    return label


def test_fingerprints_follow_the_definition(prose):
    for text in [None, "", " \n", "one", "One two", "a b c", "É É é x", "w " * 70_000, prose(300, 1)]:
        assert fingerprint(text) == plain_fingerprint(text)


def test_components_equal_those_of_all_pairs(documents, prose):
    texts = [prose(200, s) for s in range(12)]
    rows = [(100 - i, t) for i, t in enumerate(texts)]
    rows += [(200 + i, t + " extra" * (i % 3)) for i, t in enumerate(texts)] + [(300, None), (301, ""), (302, "ab")]
    found = near_duplicates(documents(rows)).collect()
    values = {r.doc_id: int(r.fingerprint, 16) for r in found}
    assert values == {i: plain_fingerprint(t) for i, t in rows}
    assert {r.doc_id: r.component_id for r in found} == smallest_reachable(list(values.items()))


def test_dense_groups_lose_no_link(spark):
    r = random.Random(3)
    centre = r.getrandbits(64)
    dense = {centre}
    while len(dense) < 400:
        dense.add(r.choice(sorted(dense)) ^ (1 << r.randrange(64)) ^ (1 << r.randrange(64)) ^ (1 << r.randrange(64)))
    values = sorted(dense | {r.getrandbits(64) for _ in range(200)})
    signed = np.array(values, dtype=np.uint64).view(np.int64).tolist()
    links = close_pairs(spark.createDataFrame([(v,) for v in signed], "fp bigint"))
    found = {n: c for n, c in connected_components(links).collect()}
    expected = smallest_reachable([(s, v) for s, v in zip(signed, values)])
    assert {s: found.get(s, s) for s in signed} == expected


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 200), (301, 300)]
    found = dict(connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect())
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}, 300: 300, 301: 300}


def test_null_ids_repeated_rows_and_empty_tables(documents):
    found = near_duplicates(documents([(None, "a b c d"), (None, None), (4, "x y z"), (4, "x y z"), (5, "")])).collect()
    assert sorted(((r.doc_id, r.component_id) for r in found), key=str) == [(4, 4), (4, 4), (5, 5), (None, 5), (None, None)]
    assert near_duplicates(documents([])).count() == 0
