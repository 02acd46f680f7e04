"""Benchmark passages inside documents, found in spite of small edits.

The CGK embedding reads a string by a random walk: each step copies the current character and then
moves on or stays, as a random bit for that step and character says. Strings a few edits apart soon
walk in step again, so their embeddings differ in few places. Windows that agree on a sample of
places become candidates; several walks with samples of their own raise the chance that one agrees.
Candidates whose longer embeddings agree in enough places are then checked by exact edit distance
over the whole item.

Windows start at every word of items and documents. How many walks that takes depends on the items:
walks are added until, of copies with as many edits as are allowed, the share ``TARGET_RECALL`` is
found in each class of item lengths. Items too short for such windows are searched as they are.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from airlake.llm.common import text_slices, whole_text, written

STEPS = 40
SAMPLED = 12
TARGET_RECALL = 0.95
MOST_WALKS = 32
#: Edited copies that are tried for each length class.
TRIED = 300
#: Steps of the longer walks, and the share of their places in which a passage agrees at least.
LONG_STEPS = 160
AGREEMENT = 0.38
#: Bytes of an item that follow the start of an indexed window at least, or half of a short item.
LEAST_REST = 50
#: Bytes from which on items are found in spite of edits. Shorter ones are found where all their words stand unchanged.
LEAST_EDITED = 40
#: Bytes under which items can't be told from ordinary text; they are never reported.
LEAST_SEARCHED = 16
BLOCK_BYTES = 4 << 20
#: Windows that are read side by side; so many fit into a core's own cache.
WALKERS = 1 << 14
#: Pieces of items that are compared side by side.
PIECES = 1 << 11
SPACE = 32
#: ASCII letters in lower case, white space and the zero byte as blanks; other bytes as they are.
PLAIN = bytes(SPACE if 9 <= b <= 13 or b == 0 else b for b in bytes(range(256)).lower())


def edit_distance_within(item: bytes, text: bytes) -> int:
    """Least number of edits that turn ``item`` into any part of ``text``.

    Bit-parallel dynamic programming: one whole column of the table is two integers.
    """
    places: dict[int, int] = {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    every, last = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, distance = every, 0, len(item)
    best = distance
    for c in text:
        same = places.get(c, 0)
        vertical = same | down
        level = (((same & up) + up) ^ up) | same
        more, less = down | ~(level | up) & every, up & level
        distance += bool(more & last) - bool(less & last)
        best = min(best, distance)
        more, less = more << 1 & every, less << 1 & every
        up, down = less | ~(vertical | more) & every, more & vertical
    return best


def piece_distances(items: np.ndarray, place: np.ndarray, width: np.ndarray, text: np.ndarray, start: np.ndarray, length: int) -> np.ndarray:
    """As ``edit_distance_within``, side by side for pieces of up to 64 bytes, each within ``length`` bytes of text."""
    lanes, one = np.arange(len(place)) * 256, np.uint64(1)
    places = np.zeros(len(place) * 256, dtype=np.uint64)
    for i in range(int(width.max())):
        here = i < width
        places[(lanes + items.take(place + i, mode="clip"))[here]] |= one << np.uint64(i)
    up, down = np.full(len(place), ~np.uint64(0)), np.zeros(len(place), dtype=np.uint64)
    last, distance = (width - 1).astype(np.uint64), width.copy()
    best = distance.copy()
    for i in range(length):
        same = places.take(lanes + text.take(start + i, mode="clip"))
        vertical = same | down
        level = (((same & up) + up) ^ up) | same
        more, less = down | ~(level | up), up & level
        distance += (more >> last & one).view(np.int64) - (less >> last & one).view(np.int64)
        np.minimum(best, distance, out=best)
        more, less = more << one, less << one
        up, down = less | ~(vertical | more), more & vertical
    return best


def word_starts(text: np.ndarray) -> np.ndarray:
    filled = text != SPACE
    return np.flatnonzero(filled & np.concatenate([[True], ~filled[:-1]]))


def edited_copy(item: bytes, edits: int, random: np.random.Generator) -> bytes:
    """The item after so many bytes were replaced, added or left out at random places."""
    out = bytearray(item)
    for kind, at, new in zip(random.integers(0, 3, edits).tolist(), random.random(edits).tolist(), random.choice(list(item), edits).tolist()):
        place = int(at * len(out))
        out[place:place + (kind > 0)] = [new] * (kind < 2)
    return bytes(out)


class PassageFinder:
    """Finds a bounded block of benchmark items in texts."""

    def __init__(self, items: list[Row], max_edits: float):
        random = np.random.default_rng(7)
        self.moves = random.integers(0, 2, (MOST_WALKS, LONG_STEPS, 256), dtype=np.int64)
        self.moves[:, :, 0] = 0  # no walk leaves the end of an item
        self.samples = [set(random.choice(STEPS, SAMPLED, replace=False).tolist()) for _ in range(MOST_WALKS)]
        self.max_edits = max_edits
        plain = [(r.item_id, (r.text or "").encode().translate(PLAIN).strip()) for r in items]
        self.items = [(i, t) for i, t in plain if len(t) >= LEAST_EDITED]
        self.short: ahocorasick.Automaton | None = None
        self.text = np.frombuffer(b"".join(t + b"\0" for _, t in self.items) + b"\0", dtype=np.uint8)
        self.begins = np.cumsum([0, *(len(t) + 1 for _, t in self.items)])
        starts = word_starts(self.text)
        starts = starts[self.text[starts] != 0]
        item = np.searchsorted(self.begins, starts, "right") - 1
        # Near the end of an item windows agree by chance.
        size = self.begins[item + 1] - self.begins[item]
        starts = starts[(starts == self.begins[item]) | (self.begins[item + 1] - starts >= np.minimum(LEAST_REST, size // 2))]
        self.index: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self._add_walks(starts, random)
        self.moves = self.moves[:len(self.index)]
        self._add_short_items([(i, t) for i, t in plain if LEAST_SEARCHED <= len(t) < LEAST_EDITED])

    def _add_short_items(self, items: list[tuple[int, bytes]]) -> None:
        numbers: dict[bytes, list[int]] = {}
        for n, (_, passage) in enumerate(items, len(self.items)):
            numbers.setdefault(passage, []).append(n)
        self.items += items
        if numbers:
            self.short = ahocorasick.Automaton()
            for passage, which in numbers.items():
                self.short.add_word(passage.decode("latin-1"), (len(passage), which))  # a character for each byte
            self.short.make_automaton()

    def _add_walks(self, starts: np.ndarray, random: np.random.Generator) -> None:
        """Index the items by as many walks as the target recall takes."""
        classes = np.log2([len(t) for _, t in self.items]).astype(int) if self.items else np.empty(0, int)
        tried = np.concatenate([np.resize(np.flatnonzero(classes == c), TRIED) for c in np.unique(classes)] or [classes])
        copies = pa.array([edited_copy(t, int(self.max_edits * len(t)), random) for t in (self.items[n][1] for n in tried)], pa.binary())
        found = np.zeros(len(tried), dtype=bool)
        while len(self.index) < MOST_WALKS and any(found[classes[tried] == c].mean() < TARGET_RECALL for c in np.unique(classes)):
            keys, last = self._embedded(self.text, starts, len(self.index))
            order = np.argsort(keys[last != 0])  # walks that reach the end of their item are left out
            keys, places = keys[last != 0][order], starts[last != 0][order]
            seen = np.zeros(1 << 20, dtype=bool)  # most windows of a document end here
            seen[keys >> np.uint64(44)] = True
            self.index.append((seen, keys, places))
            found[[row for row, n in self.find(copies, len(self.index) - 1) if n == tried[row]]] = True
        if len(found) and found.mean() < TARGET_RECALL:
            logging.getLogger(__name__).warning(
                "%d walks find %.0f%% of the passages with as many edits as are allowed", len(self.index), 100 * found.mean())

    def _embedded(self, text: np.ndarray, starts: np.ndarray, walk: int) -> tuple[np.ndarray, np.ndarray]:
        """A hash of the sampled places of each window's embedding, and the last byte read."""
        keys, last = np.zeros(len(starts), dtype=np.uint64), np.zeros(len(starts), dtype=np.uint8)
        for begin in range(0, len(starts), WALKERS):
            at, key = starts[begin:begin + WALKERS].copy(), keys[begin:begin + WALKERS]
            for step in range(max(self.samples[walk]) + 1):
                read = text.take(at, mode="clip")  # no place is beyond the end, so nothing needs to be checked
                if step in self.samples[walk]:
                    key ^= read
                    key *= np.uint64(0x9E3779B97F4A7C15)
                    key ^= key >> np.uint64(29)
                at += self.moves[walk, step].take(read, mode="clip")
            last[begin:begin + WALKERS] = read
        return keys * np.uint64(0x9E3779B97F4A7C15), last

    def _agreement(self, text: np.ndarray, at: np.ndarray, place: np.ndarray, walk: int) -> np.ndarray:
        """Share of places in which the embeddings of text and item windows agree, up to the item's end."""
        same, steps = np.zeros(len(at)), np.zeros(len(at))
        for moves in self.moves[walk]:
            read, item = text.take(at), self.text.take(place)
            same += (read == item) & (item != 0)
            steps += item != 0
            at, place = at + moves.take(read), place + moves.take(item)
        return same / steps

    def find(self, texts: pa.Array, first_walk: int = 0) -> dict[tuple[int, int], int]:
        """Edit distance by (row, index of the item), for the items that the texts contain."""
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset:texts.offset + len(texts) + 1]
        joined = texts.buffers()[2][int(offsets[0]):int(offsets[-1])].to_pybytes().translate(PLAIN) if len(texts) and texts.buffers()[2] else b""
        ends = offsets[1:] - offsets[0]
        text = np.frombuffer(joined + bytes(LONG_STEPS), dtype=np.uint8)
        starts = word_starts(text[:len(joined)])
        hits = [np.empty((3, 0), dtype=np.int64)]  # text, item, and where the item would begin
        for walk, (seen, known, places) in enumerate(self.index[first_walk:], first_walk):
            keys, _ = self._embedded(text, starts, walk)
            maybe = np.flatnonzero(seen[keys >> np.uint64(44)])
            first, last = (np.searchsorted(known, keys[maybe], side) for side in ("left", "right"))
            matches = last - first
            at = starts[np.repeat(maybe, matches)]
            place = places[np.arange(matches.sum()) + np.repeat(first - np.cumsum(matches) + matches, matches)]
            alike = self._agreement(text, at, place, walk) >= AGREEMENT
            at, place = at[alike], place[alike]
            item = np.searchsorted(self.begins, place, "right") - 1
            hits.append(np.stack([np.searchsorted(ends, at, "right"), item, at - place + self.begins[item]]))
        return self._checked(joined, ends, np.concatenate(hits, axis=1)) | self._unchanged(joined, ends)

    def _unchanged(self, joined: bytes, ends: np.ndarray) -> dict[tuple[int, int], int]:
        """The short items whose words stand in a text one after the other."""
        found: dict[tuple[int, int], int] = {}
        for last, (size, which) in self.short.iter(joined.decode("latin-1")) if self.short else ():
            begin, end = last + 1 - size, last + 1
            row = int(np.searchsorted(ends, begin, "right"))
            first = int(ends[row - 1]) if row else 0
            if end <= ends[row] and (begin == first or joined[begin - 1] == SPACE) and (end == ends[row] or not joined[end:end + 1].isalnum()):
                found |= {(row, n): 0 for n in which}
        return found

    def _least_edits(self, text: np.ndarray, item: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Edits that turn an item into a part of a stretch of text at least: the sum of those of its pieces."""
        size = np.diff(self.begins) - 1
        pieces = -(-size // 64)
        order = np.argsort((right - left), kind="stable")  # stretches of like length are read side by side
        of = np.repeat(order, pieces[item[order]])
        number = np.arange(len(of)) - np.repeat(np.cumsum(pieces[item[order]]) - pieces[item[order]], pieces[item[order]])
        width = (size // pieces)[item[of]]
        place = self.begins[item[of]] + number * width
        edits = np.empty(len(of))
        for begin in range(0, len(of), PIECES):
            part = slice(begin, begin + PIECES)
            edits[part] = piece_distances(self.text, place[part], width[part], text, left[of[part]], int((right - left)[of[part]].max()))
        return np.bincount(of, weights=edits, minlength=len(item))

    def _checked(self, joined: bytes, ends: np.ndarray, hits: np.ndarray) -> dict[tuple[int, int], int]:
        """Exact edit distances of the candidates. Those that begin close together are looked at as one stretch."""
        row, item, begin = hits = hits[:, np.lexsort(hits[::-1])]
        slack = (self.max_edits * (np.diff(self.begins) - 1)).astype(int)
        new = np.ones(len(row), dtype=bool)
        new[1:] = (np.diff(row) != 0) | (np.diff(item) != 0) | (np.diff(begin) > slack[item[1:]])
        first, last = np.flatnonzero(new), np.flatnonzero(np.append(new[1:], True)[:len(new)])
        row, item = row[first], item[first]
        left = np.maximum(begin[first] - slack[item], np.append(0, ends)[row])
        right = np.minimum(begin[last] + slack[item] + np.diff(self.begins)[item] - 1, ends[row])
        near = self._least_edits(np.frombuffer(joined, dtype=np.uint8), item, left, right) <= slack[item]
        found: dict[tuple[int, int], int] = {}
        for r, n, start, stop in zip(*(x[near].tolist() for x in (row, item, left, right))):
            passage, part = self.items[n][1], joined[start:stop]
            distance = 0 if passage in part else edit_distance_within(passage, part)
            if distance <= slack[n]:
                found[r, n] = min(distance, found.get((r, n), distance))
        return found


def _finders(benchmark: DataFrame, max_edits: float) -> Iterator[PassageFinder]:
    """The benchmark in blocks of bounded size."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(size / BLOCK_BYTES)
    for block in range(blocks):
        yield PassageFinder(benchmark.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
                            .select("item_id", "text").collect(), max_edits)


def find_passages(documents: DataFrame, benchmark: DataFrame, max_edits: float = 0.2) -> DataFrame:
    """Pairs of documents and the benchmark items that they contain.

    Returns doc_id, item_id, edits (of bytes, ignoring the case of A-Z and the kind of white space)
    and item_bytes; ``max_edits`` limits edits as a share of the item. Items under ``LEAST_EDITED``
    bytes are found unchanged only, those under ``LEAST_SEARCHED`` never. Documents without such
    passages have no row. Null texts contain nothing. Rows that repeat a doc_id or an item_id are
    reported each.
    """
    schema = "doc_id bigint, item_id bigint, edits bigint, item_bytes bigint"
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), whole_text().alias("text"))

    def searched(finder: PassageFinder) -> DataFrame:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                first = 0
                for part in text_slices(batch["text"]):
                    hits = finder.find(part)
                    rows = pa.array([first + row for row, _ in hits], pa.int64())
                    items = [finder.items[n] for _, n in hits]
                    yield pa.RecordBatch.from_arrays([
                        batch["doc_id"].take(rows), pa.array([i for i, _ in items], pa.int64()),
                        pa.array(hits.values(), pa.int64()), pa.array([len(t) for _, t in items], pa.int64())],
                        ["doc_id", "item_id", "edits", "item_bytes"])
                    first += len(part)

        return texts.mapInArrow(search, schema)

    found = documents.sparkSession.createDataFrame([], schema)
    for n, finder in enumerate(_finders(benchmark, max_edits)):
        found = (written(found) if n else found).unionByName(searched(finder))  # only one block is held at a time
    return found


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, max_edits: float = 0.2) -> DataFrame:
    """The documents, all columns kept, that contain no benchmark item."""
    def cleaned(finder: PassageFinder, rest: DataFrame) -> DataFrame:
        def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                first, keep = 0, np.ones(batch.num_rows, dtype=bool)
                for part in text_slices(batch["text"].fill_null("")):
                    keep[[first + row for row, _ in finder.find(part)]] = False
                    first += len(part)
                yield batch.filter(pa.array(keep))

        return rest.mapInArrow(clean, rest.schema)

    for n, finder in enumerate(_finders(benchmark, max_edits)):
        documents = cleaned(finder, written(documents) if n else documents)
    return documents
