"""Scoring text with probabilistic suffix trees over words and characters.

A word is read after the words before it. A context of one or more words is kept where it predicts what
follows better than its own last words do, whatever share of the text it makes up. Contexts and their
followers are counted in tables that grow with the collection. Plain word counts are the shortest
suffix, and a tree over characters spells the words that they don't know.

The tree over characters holds every context of up to ``DEPTH`` bytes that makes up at least ``LEAST_SHARE`` of the
training words, which bounds its size whatever the input. A context whose next-byte distribution
diverges from that of its longest shorter suffix keeps a smoothed distribution of its own; the
others use their suffix's. Contexts of that kind form an automaton: reading a byte leads from the
longest known suffix of the word so far to the next one.

A text is read as its lower-case words and an end. As in Witten-Bell smoothing, a word's probability
without a context is (count + distinct * spelling) / (tokens + distinct). After a context that is kept,
it is (count after the context - DISCOUNT) / occurrences of the context, for followers seen twice or
more, and what remains of the context's occurrences is shared out by the probability after the
context without its first word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlake.llm.common import shard_count, text_slices, whole_text, written, written_meanwhile
from airlake.llm.phrases import packed, sorted_places, unpacked

DEPTH = 5
LEAST_SHARE = 5e-5
#: Nats by which a context's distribution must differ from its suffix's.
LEAST_DIVERGENCE = 0.01
#: Weight of the suffix's distribution, in occurrences of the context.
SMOOTHING = 4.0
#: Words and runs of words that are seen less often are left to the shorter suffix, and so is this part of the others.
LEAST_COUNT, DISCOUNT = 2, 0.5
#: Chances and gains travel as integers, in these parts of a bit and of a nat.
BIT_PARTS, GAIN_PARTS = 8, 64
SHARD_BYTES = 8 << 20
PART_STEP = 0x2545F4914F6CDD1D >> 8
#: Kinds of blocks beside the counts of runs of words, which are named by their length.
TEXTS, WORDS = -1, 0
#: The end of a text counts as a word without letters.
TEXT_END = ""
BLOCK = pa.schema([("shard", pa.int64()), ("kind", pa.int32()), ("bucket", pa.int64()), ("numbers", pa.binary()), ("others", pa.binary())])
SCORES = pa.schema([("doc_id", pa.int64()), ("training", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                    ("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])
END = 10
LANE = 512
#: So many words of a shard, the most frequent ones, have small numbers in its stored texts.
FREQUENT = 1024
SPELLED_BYTES, SPELLED_BLOCKS = 1 << 20, 64
#: Chances are worked out for so many places of a shard at once.
STRETCH = 1 << 16


def plain_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts end to end, and where each one's end mark stands. ``DEPTH`` marks part them."""
    plain = [b" ".join([*t.encode().lower().split(), b""]) for t in texts.to_pylist()]
    ends = np.cumsum([len(p) + DEPTH for p in plain])
    marks = bytes([END]) * DEPTH
    return np.frombuffer(marks + marks.join(plain) + marks, dtype=np.uint8), ends


def _joined(words: pa.Array, between: str) -> bytes:
    return pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), between)[0].as_buffer().to_pybytes()


def word_bytes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """As ``plain_bytes``, for texts that are one lower-case word each, or empty."""
    letters, size = np.frombuffer(_joined(words, ""), dtype=np.uint8), pc.binary_length(words).to_numpy()
    filled = size > 0
    ends = np.cumsum(size + filled + DEPTH)
    text = np.full(ends[-1] + DEPTH, END, dtype=np.uint8)
    text[np.arange(len(letters)) + np.repeat(ends - filled - np.cumsum(size), size)] = letters
    text[(ends - 1)[filled]] = ord(" ")
    return text, ends


def _counted_grams(texts: Iterator[tuple[pa.Array, np.ndarray]]) -> pa.RecordBatch:
    """Occurrences of each run of ``DEPTH`` + 1 bytes, packed into an integer. Each text comes with its own count."""
    grams, counts = np.empty(0, np.int64), np.empty(0, np.int64)
    for part, times in texts:
        text, ends = plain_bytes(part)
        runs = np.zeros(len(text) - DEPTH, dtype=np.int64)
        for i in range(DEPTH + 1):
            runs = runs << 8 | text[i:len(text) - DEPTH + i]
        counted = np.ones(len(runs), dtype=bool)  # of the marks after a text only the first is part of it
        for i in range(1, DEPTH):
            counted[ends - DEPTH + i] = False
        new, same = np.unique(runs[counted], return_inverse=True)
        n = np.bincount(same, weights=np.repeat(times, np.diff(ends, prepend=0))[counted])
        both, where = np.unique(np.concatenate([grams, new]), return_inverse=True)
        counts = np.bincount(where, weights=np.concatenate([counts, n]), minlength=len(both)).astype(np.int64)
        grams = both
    return pa.RecordBatch.from_arrays([pa.array(grams), pa.array(counts)], ["gram", "n"])


class SuffixTree:
    """The automaton, with a log10 probability for each state and next byte."""

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray]]):
        """``levels[d]``: packed runs of d + 1 bytes, the last one following a context of d bytes, and counts."""
        runs, counts = levels[0]
        total = int(counts.sum())
        self.letter = np.zeros(256, dtype=np.int64)  # 0: not in the training text
        self.letter[runs] = np.arange(1, len(runs) + 1)
        letters = len(runs) + 1
        share = np.full(letters, 1 / (total + 256))
        share[1:] = (counts + 1) / (total + 256)
        shares, step = [share[None, :]], [np.zeros((1, letters), dtype=np.int32)]
        above, first = np.zeros(1, dtype=np.int64), 0
        for depth, (runs, counts) in enumerate(levels[1:], 1):
            contexts, row = np.unique(runs >> 8, return_inverse=True)
            seen = np.zeros((len(contexts), letters))
            seen[row, self.letter[runs & 255]] = counts
            suffix = np.searchsorted(above, contexts & (1 << 8 * (depth - 1)) - 1)
            prefix = np.searchsorted(above, contexts >> 8)
            base, size = shares[-1][suffix], seen.sum(axis=1, keepdims=True)
            with np.errstate(divide="ignore", invalid="ignore"):
                divergence = np.nansum(seen / size * np.log(seen / size / base), axis=1)
            own = (seen + SMOOTHING * base) / (size + SMOOTHING)
            shares.append(np.where(divergence[:, None] >= LEAST_DIVERGENCE, own, base))
            here = first + len(above)
            step[-1][prefix, self.letter[contexts & 255]] = np.arange(here, here + len(contexts))
            step.append(step[-1][suffix])
            above, first = contexts, here
        self.letters = letters
        # The next state and the probability lie side by side, since both are read at once.
        logs = np.log10(np.concatenate(shares)).astype(np.float32)
        self.moves = np.concatenate(step).astype(np.int64).ravel() << 32 | logs.view(np.uint32).ravel()

    def move(self, state: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Next states, and the log10 probabilities of the letters that lead there."""
        found = self.moves.take(state * self.letters + letter)
        return found >> 32, found.astype(np.uint32).view(np.float32)

    def reached(self, text: np.ndarray) -> np.ndarray:
        """log10 probability of all bytes before each place of the text, from ``DEPTH`` on.

        The state depends on the last ``DEPTH`` bytes alone, so the text is cut into lanes that are
        read side by side, each from ``DEPTH`` bytes earlier on.
        """
        lanes = -(-(len(text) - DEPTH) // LANE)
        letters = np.zeros(DEPTH + lanes * LANE, dtype=np.int64)
        letters[:len(text)] = self.letter[text]
        at = np.arange(lanes) * LANE
        state, logs = np.zeros(lanes, dtype=np.int64), np.empty((LANE, lanes), dtype=np.float32)
        for i in range(DEPTH + LANE):
            state, log = self.move(state, letters.take(at + i))
            if i >= DEPTH:
                logs[i - DEPTH] = log
        return np.concatenate([np.zeros(DEPTH + 1), np.cumsum(logs.T.ravel(), dtype=np.float64)])

    def spelled(self, words: pa.Array) -> np.ndarray:
        """log10 probability of each word by its letters and the blank after it, and of the end of a text."""
        chances = []
        for part in text_slices(words, SPELLED_BYTES):
            text, ends = word_bytes(part)
            reached, size = self.reached(text), pc.binary_length(part).to_numpy()
            chances.append(reached[ends + (size == 0)] - reached[ends - size - (size > 0)])
        return np.concatenate(chances)


def fit_suffix_tree(texts: DataFrame) -> SuffixTree:
    """Count all of a ``text`` column on the executors and build the tree from the frequent contexts.

    A column ``n``, if there is one, says how many times each text counts.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> Iterator[tuple[pa.Array, np.ndarray]]:
            for batch in batches:
                first = 0
                for part in text_slices(batch["text"]):
                    yield part, batch["n"].to_numpy()[first:first + len(part)]
                    first += len(part)
        yield _counted_grams(counted())

    times = F.col("n") if "n" in texts.columns else F.lit(1)
    counted = texts.select("text", times.cast("bigint").alias("n")).mapInArrow(count, "gram bigint, n bigint")
    levels = []
    with written_meanwhile(counted.groupBy("gram").agg(F.sum("n").alias("n"))) as grams:
        total = grams.agg(F.sum("n")).first()[0] or 0
        for depth in range(DEPTH + 1):
            run = F.col("gram").bitwiseAND(F.lit((1 << 8 * (depth + 1)) - 1))
            counted = grams.groupBy(run.alias("run")).agg(F.sum("n").alias("n"))
            frequent = counted.selectExpr("run", "n", "sum(n) over (partition by shiftright(run, 8)) as seen").filter(
                F.col("seen") >= LEAST_SHARE * total)  # at most 1 / LEAST_SHARE contexts
            table = frequent.select("run", "n").orderBy("run").toArrow()
            levels.append((table["run"].to_numpy(), table["n"].to_numpy()))
    return SuffixTree(levels)


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words, and the number of each text's."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words, ends = split.flatten(), np.cumsum(pc.list_value_length(split).to_numpy())
    filled = pc.not_equal(words, "")
    before = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False), dtype=np.int32)])
    return words.filter(filled), np.diff(before[ends], prepend=0)


def _pack(*columns: np.ndarray) -> bytes:
    """Compress columns of 64-bit integers."""
    halves = np.array(columns, dtype="<i8").view("<i4").reshape(len(columns), -1, 2)
    return packed(halves.transpose(0, 2, 1).reshape(2 * len(columns), -1))


def _unpack(data: bytes) -> np.ndarray:
    halves = unpacked(data)
    return np.ascontiguousarray(halves.reshape(len(halves) // 2, 2, -1).transpose(0, 2, 1)).view("<i8")[:, :, 0]


def _pack_text(word: np.ndarray) -> bytes:
    """Compress texts given as word numbers: the most frequent ones, then the texts with those numbered first."""
    counts = np.bincount(word)
    often = np.argsort(-counts, kind="stable")[:FREQUENT]
    code = np.arange(len(often), len(often) + len(counts), dtype=np.int32)
    code[often] = np.arange(len(often))
    return packed(np.concatenate([often, code[word]])[None, :])


def _unpack_text(data: bytes, words: int) -> np.ndarray:
    """The texts as word numbers, of which there are ``words``."""
    code, often = unpacked(data)[0], min(words, FREQUENT)
    return np.concatenate([code[:often], np.arange(words, dtype=np.int32)])[code[often:]]


def _pack_words(words: pa.Array) -> bytes:
    plain = _joined(words, " ")
    return len(plain).to_bytes(8, "little") + pa.Codec("zstd").compress(plain, asbytes=True)


def _unpack_words(data: bytes) -> pa.Array:
    plain = pa.Codec("zstd").decompress(data[8:], int.from_bytes(data[:8], "little"), asbytes=True)
    return pc.split_pattern(pa.array([plain.decode()], pa.large_string()), " ").flatten().cast(pa.string())


def _bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed ^ mixed >> np.uint64(31)) % np.uint64(buckets)).astype(np.int64)


def _numbered(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct combination of keys stands first, in their order, and the number of each in that order."""
    order = sorted_places(*keys).astype(np.int32)
    new = np.zeros(len(order), dtype=bool)
    new[:1] = True
    for key in keys:
        key = key[order]
        new[1:] |= key[1:] != key[:-1]
    same = np.empty(len(order), dtype=np.int32)
    same[order] = np.cumsum(new, dtype=np.int32) - 1
    return order[new], same


def _runs(buckets: np.ndarray) -> list[tuple[int, slice]]:
    """The buckets of a sorted array, and where each one stands."""
    starts = np.flatnonzero(np.diff(buckets, prepend=-1))
    return [(int(buckets[a]), slice(a, b)) for a, b in zip(starts, [*starts[1:], len(buckets)])]


def _blocks(rows: list[tuple]) -> pa.Table:
    return pa.table([pa.array(column, field.type) for column, field in zip(zip(*rows), BLOCK)] if rows
                    else [pa.array([], field.type) for field in BLOCK], schema=BLOCK)


def _store(buckets: int):
    """Cut a task's documents into shards: their texts as word numbers, and their words by bucket."""
    def stored(shard: int, rows: pa.Table) -> Iterator[pa.RecordBatch]:
        rows = rows.combine_chunks()
        texts, learned = rows["text"].combine_chunks(), rows["training"].to_numpy()
        words, lengths = zip(*map(_words, text_slices(texts)))
        coded, lengths = pa.chunked_array([*words, pa.array([TEXT_END])]).dictionary_encode().combine_chunks(), np.concatenate(lengths)
        del words
        numbers = coded.indices.to_numpy()
        numbers = np.insert(numbers[:-1], np.cumsum(lengths), numbers[-1])
        counts = np.bincount(numbers[np.repeat(learned > 0, lengths + 1)], minlength=len(coded.dictionary))
        bucket = _bucket(pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False), buckets)
        order = pc.sort_indices(pa.table([bucket, coded.dictionary], ["bucket", "word"]),
                                sort_keys=[("bucket", "ascending"), ("word", "ascending")]).to_numpy()
        place = np.empty(len(order), dtype=np.int32)
        place[order] = np.arange(len(order))
        ids = rows["doc_id"]
        found = [(shard, TEXTS, 0, _pack_text(place[numbers]), _pack(
            lengths + 1, learned, ids.is_valid().to_numpy(), ids.fill_null(0).to_numpy()))]
        vocabulary, counts = coded.dictionary.take(pa.array(order)), counts[order]
        found += [(shard, WORDS, b, _pack(counts[at]), _pack_words(vocabulary[at])) for b, at in _runs(bucket[order])]
        yield from _blocks(found).to_batches()

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, shard = [], 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                held.append(batch.slice(start, 1000))
                size += held[-1]["text"].nbytes
                if size >= SHARD_BYTES:
                    yield from stored(shard, pa.Table.from_batches(held))
                    held, size, shard = [], 0, shard + 1
        if held:
            yield from stored(shard, pa.Table.from_batches(held))
    return store


def _count_words(buckets: int):
    """Add up the shards' counts of a bucket's words. Each shard gets the totals and numbers of its own."""
    def count(rows: pa.Table) -> pa.Table:
        bucket, shards = rows["bucket"][0].as_py(), rows["shard"].to_pylist()
        counts = [_unpack(data)[0] for data in rows["numbers"].to_pylist()]
        coded = pa.concat_arrays([_unpack_words(data) for data in rows["others"].to_pylist()]).dictionary_encode()
        place = coded.indices.to_numpy()
        totals = np.bincount(place, weights=np.concatenate(counts), minlength=len(coded.dictionary)).astype(np.int64)
        rank = np.empty(len(totals), dtype=np.int64)  # numbers in the order of words compress well
        rank[pc.sort_indices(coded.dictionary).to_numpy()] = np.arange(len(totals))
        numbers = np.where(totals >= LEAST_COUNT, rank * buckets + bucket + 1, 0)
        found = [(shard, 1, bucket, _pack(totals[own], numbers[own]), None)
                 for shard, own in zip(shards, np.split(place, np.cumsum([len(c) for c in counts])[:-1]))]
        learned = totals > 0
        if learned.any():
            found.append((None, WORDS, bucket, _pack(totals[learned]), _pack_words(coded.dictionary.filter(pa.array(learned)))))
        return _blocks(found)
    return count


def _count_runs(length: int, buckets: int, last: bool):
    """Add up the shards' counts of a bucket's runs of words, and what they say about their contexts.

    Only longer runs ask for the numbers of these, so the ``last`` length goes without.
    """
    def count(rows: pa.Table) -> pa.Table:
        bucket, shards = rows["bucket"][0].as_py(), rows["shard"].to_pylist()
        runs = [_unpack(data) for data in rows["numbers"].to_pylist()]
        asked = [_unpack(data) for data in rows["others"].to_pylist()]
        word, counts, bits = np.concatenate(runs, axis=1)
        keys, followers = np.concatenate(asked, axis=1)
        contexts, context = np.unique(keys, return_inverse=True)
        places = np.split(context, np.cumsum([a.shape[1] for a in asked])[:-1])
        context = np.repeat(context, followers)
        words, word = np.unique(word, return_inverse=True)
        _, first, same = np.unique(context * max(len(words), 1) + word, return_index=True, return_inverse=True)
        totals = np.bincount(same, weights=counts, minlength=len(first)).astype(np.int64)
        often = totals >= LEAST_COUNT
        numbers = np.where(often, np.cumsum(often) * buckets + bucket, 0)
        totals = np.where(often, totals, 0)
        counted = np.array([totals] if last else [totals, numbers])
        of, n = context[first[often]], totals[often]
        gain = n * (np.log(n - 1 - DISCOUNT) + bits[first[often]] * np.log(2) / BIT_PARTS)
        again, kinds, gain = (np.bincount(of, weights=w, minlength=len(contexts)) for w in (n, np.ones(len(n)), gain * GAIN_PARTS))
        said = np.rint([again, kinds, gain]).astype(np.int64)
        found = []
        for shard, own, place in zip(shards, np.split(same, np.cumsum([r.shape[1] for r in runs])[:-1]), places):
            found.append((shard, length, bucket, _pack(*counted[:, own]), _pack(*said[:, place])))
        return _blocks(found)
    return count


def _log_of_sum(value: np.ndarray, log: np.ndarray) -> np.ndarray:
    """log10 of ``value`` + 10 ** ``log``, also where the power is too small for a number, as for very long words."""
    return np.where(value > 0, np.log10(np.where(value > 0, value, 1) + 10 ** log), log)


class _Shard:
    """The texts of a shard as word numbers, with the chance of every word as far as the counts are known.

    Arrays with an entry for each word of the texts take most of a task's memory. So there are few of them, of 32 bits
    where that is enough, and what the counts say of a word is looked up only where it is needed.
    """

    def __init__(self, rows: pa.Table, model: Model):
        rows = rows.sort_by([("kind", "ascending"), ("bucket", "ascending")])
        self.model, blocks = model, {}
        for kind, numbers, others in zip(*[rows[name].to_pylist() for name in ("kind", "numbers", "others")]):
            blocks.setdefault(kind, []).append((numbers, others))
        del rows
        (texts, documents), = blocks.pop(TEXTS)
        self.lengths, self.learned, self.named, self.doc_id = _unpack(documents)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.word_totals, self.word_numbers = self.totals, self.numbers = np.concatenate([_unpack(n) for n, _ in blocks.pop(1)], axis=1)
        self.word = _unpack_text(texts, len(self.totals))
        spelled = np.concatenate([unpacked(logs)[0].view(np.float32) for logs, _ in blocks.pop(WORDS)]).astype(np.float64)
        log = _log_of_sum(self.totals, np.log10(max(model.distinct, 1)) + spelled) - np.log10(max(model.tokens + model.distinct, 1))
        self.log = log[self.word]  # log10 of each word's chance
        self.run = self.word  # the run of words that ends at each place, as its place in totals and numbers
        for length in range(2, model.longest + 1):
            self.ask(length)
            if length not in blocks:
                break
            self.hear(blocks.pop(length), length == model.longest)

    def ask(self, length: int) -> None:
        """Find the runs of ``length`` words to count and their contexts, by bucket."""
        again = self.numbers > 0
        self.contexts, self.occurrences = self.numbers[again], self.totals[again]
        known = again[self.run]
        follows = np.roll(known, 1)
        follows[self.starts] = False
        self.places = np.flatnonzero(follows).astype(np.int32)  # with a context that is seen again
        self.context = (np.cumsum(again, dtype=np.int32) - 1)[self.run[self.places - 1]]
        # Followers of a context with very many are dealt out to parts, each of which knows its own.
        parts = self.occurrences // self.model.together + 1
        start = np.cumsum(parts) - parts
        self.part_of = np.repeat(np.arange(len(parts)), parts)
        keys = self.contexts[self.part_of] + (np.arange(len(self.part_of)) - start[self.part_of]) * PART_STEP
        bucket = _bucket(keys, self.model.buckets)
        order = sorted_places(bucket)
        self.part_of, self.part_key, self.part_bucket = self.part_of[order], keys[order], bucket[order]
        place_of_part = np.empty(len(order), dtype=np.int64)
        place_of_part[order] = np.arange(len(order))
        # A run isn't seen again unless its last words are.
        asked = known[self.places]
        self.asked, context = self.places[asked], self.context[asked]
        first, same = _numbered(context, self.word[self.asked])
        context = context[first]
        part = _bucket(self.word_numbers[self.word[self.asked[first]]] + PART_STEP, 1 << 30) % parts[context]
        part = place_of_part[start[context] + part]
        order = sorted_places(part)
        place = np.empty(len(order), dtype=np.int32)
        place[order] = np.arange(len(order))
        self.same, self.first, self.run_part = place[same], self.asked[first[order]], part[order]

    def questions(self, shard: int, length: int) -> pa.Table:
        learned = np.repeat(self.learned > 0, self.lengths)[self.asked]
        counts = np.bincount(self.same[learned], minlength=len(self.first))
        bits = np.rint(-self.log[self.first] / np.log10(2) * BIT_PARTS).astype(np.int64)
        runs = np.array([self.word_numbers[self.word[self.first]], counts, bits])
        # Runs stand in the order of their contexts, so the number of runs after each context tells whose they are.
        followers = np.bincount(self.run_part, minlength=len(self.part_key))
        ends = np.concatenate([[0], np.cumsum(followers)])
        return _blocks([(shard, length, b, _pack(*runs[:, ends[own.start]:ends[own.stop]]), _pack(self.part_key[own], followers[own]))
                        for b, own in _runs(self.part_bucket)])

    def hear(self, answers: list[tuple[bytes, bytes]], last: bool) -> None:
        """Let the contexts that are kept change the chances of the words after them."""
        totals, *numbers = np.concatenate([_unpack(counted) for counted, _ in answers], axis=1)
        said = np.concatenate([_unpack(others) for _, others in answers], axis=1)
        again, kinds, gain = (np.bincount(self.part_of, weights=s, minlength=len(self.contexts)) for s in said)
        n = self.occurrences
        rest = (n - again + DISCOUNT * kinds) / n
        gain = gain / GAIN_PARTS - again * np.log(n - 1) + (n - again) * np.log(rest)
        kept = (again > 0) & (gain >= LEAST_DIVERGENCE * n)
        self.run = np.full(len(self.word), len(totals), dtype=np.int32)
        self.run[self.asked] = self.same
        self.totals = np.append(totals, 0)
        if not last:
            self.numbers = np.append(numbers[0], 0)
        for start in range(0, len(self.places), STRETCH):
            at, context = self.places[start:start + STRETCH], self.context[start:start + STRETCH]
            chosen = kept[context]
            at, context = at[chosen], context[chosen]
            self.log[at] = _log_of_sum(np.maximum(self.totals[self.run[at]] - DISCOUNT, 0) / n[context], np.log10(rest[context]) + self.log[at])
        del self.places, self.context, self.asked, self.same, self.first, self.part_of, self.run_part  # they take much memory

    def scores(self) -> pa.Table:
        def summed(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, self.starts)

        tokens, distinct = self.model.tokens, self.model.distinct
        return pa.table([
            pa.array(self.doc_id, mask=self.named == 0), self.learned > 0, self.lengths, summed((self.word_totals > 0).astype(np.int64)[self.word]),
            np.full(len(self.lengths), tokens), summed(np.log10(self.word_totals + 1)[self.word]) - self.lengths * np.log10(tokens + distinct + 1),
            summed(self.log)], schema=SCORES)


@dataclass(frozen=True)
class Model:
    """What every task knows of the collection."""

    tokens: int
    distinct: int
    longest: int
    buckets: int
    together: int


def _spell(tree: Broadcast):
    """The shards' words as the log10 probability of their letters, and their texts as they are."""
    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_text = pc.equal(batch["kind"], TEXTS)
            yield batch.filter(is_text)
            batch = batch.filter(pc.invert(is_text))
            for start in range(0, batch.num_rows, SPELLED_BLOCKS):  # many words are read side by side
                rows = batch.slice(start, SPELLED_BLOCKS).to_pylist()
                words = [_unpack_words(row["others"]) for row in rows]
                logs = tree.value.spelled(pa.concat_arrays(words)).astype(np.float32).view(np.int32)
                each = np.split(logs, np.cumsum([len(w) for w in words])[:-1])
                yield from _blocks([(row["shard"], WORDS, row["bucket"], packed(own[None, :]), None) for row, own in zip(rows, each)]).to_batches()
    return spell


def _vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for numbers, words in zip(batch["numbers"].to_pylist(), batch["others"].to_pylist()):
            yield pa.RecordBatch.from_arrays([_unpack_words(words), pa.array(_unpack(numbers)[0])], ["text", "n"])


def score_documents(documents: DataFrame, training: Column, longest: int = 3, together: int = 1 << 20) -> DataFrame:
    """Score every text with models of the words and of the characters in the training texts.

    ``training`` is a condition that chooses the rows to learn from (null: don't). Contexts have up to
    ``longest`` - 1 words. Returns doc_id, training, n_tokens (words and one end), n_known (those seen in
    training), train_tokens, base_score (the words' log10 probability by add-one smoothed counts) and
    score (the text's log10 probability by the suffix trees). Null texts are empty ones. Rows that repeat
    a doc_id are scored each. Without training rows all words are unknown and all bytes equally likely.

    The counts of words and of runs of words grow with the collection, so they are not sent to every
    task. Each shard of documents asks the buckets that count them about its own, one length after the
    other. A context with more than ``together`` occurrences is spread over several buckets.
    """
    spark = documents.sparkSession
    docs = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), whole_text().alias("text"),
                            F.coalesce(training, F.lit(False)).cast("int").alias("training"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0]
    buckets = shard_count(spark, size or 0, SHARD_BYTES, 1)
    schema = "shard bigint, kind int, bucket bigint, numbers binary, others binary"
    with written_meanwhile(docs.mapInArrow(_store(buckets), schema)) as shards:
        answers = written(shards.filter(F.col("kind") == WORDS).groupBy("bucket").applyInArrow(_count_words(buckets), schema), drop_shuffles=True)
        with written_meanwhile(answers.filter("shard is null").mapInArrow(_vocabulary, "text string, n bigint")) as vocabulary:
            tokens, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
            tree = spark.sparkContext.broadcast(fit_suffix_tree(vocabulary))
        spelled = written(shards.mapInArrow(_spell(tree), schema))  # from here on nothing needs the words themselves
    known = spelled.unionByName(answers.filter("shard is not null"))
    model = Model(tokens, distinct, longest, buckets, together)

    def asking(length: int):
        return lambda rows: _Shard(rows, model).questions(rows["shard"][0].as_py(), length)

    for length in range(2, longest + 1):
        with written_meanwhile(known.groupBy("shard").applyInArrow(asking(length), schema)) as questions:
            answers = questions.groupBy("bucket").applyInArrow(_count_runs(length, buckets, length == longest), schema)
            known = known.unionByName(written(answers, drop_shuffles=True))
    return known.groupBy("shard").applyInArrow(
        lambda rows: _Shard(rows, model).scores(),
        "doc_id bigint, training boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
