import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest

from airlake.llm.exact_dedup import PerfectHash, deduplicate

ROWS = [(1, "one two"), (2, "one\ttwo\n"), (3, "onetwo"), (4, None), (5, ""), (6, " \r\x0b\x0c"), (7, "one two"),
        (8, "One two"), (9, "long " * 30_000), (10, "long" * 30_000), (11, "same"), (11, "same"), (11, "other"), (None, "same"),
        (None, "alone"), (12, "é è"), (13, "éè"), (14, "one two\n")]


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub("[\x20\x09-\x0d]", "", text or "")].append((-len(text or ""), doc_id is None, doc_id))
    out = []
    for doc_id, text in rows:
        plain = re.sub("[\x20\x09-\x0d]", "", text or "")
        keep = min(groups[plain])[2]
        out.append((doc_id, keep, len(groups[plain]), doc_id == keep, hashlib.sha256(plain.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("known", [0, 7, len(ROWS)])
def test_groups_are_the_same_for_any_history(documents, known):
    found = deduplicate(documents(ROWS[:known]), documents(ROWS[known:]))
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(map(tuple, found.collect()), key=str) == expected(ROWS)


def test_empty_tables(documents):
    assert deduplicate(documents([]), documents([])).count() == 0


def test_perfect_hash_has_a_slot_for_each_digest():
    digests = np.frombuffer(b"".join(hashlib.sha256(bytes([i % 256, i // 256])).digest() for i in range(5000)), np.uint8).reshape(-1, 32)
    index = PerfectHash(digests[:4000])
    assert sorted(index.slots(digests[:4000])) == list(range(4000))
    assert index.slots(digests[4000:]).max() < 4000
