"""Phrases whose words occur together more often than chance, counted by full-text indexes over words.

The collection is cut into shards of bounded size. Each shard stores its texts as word numbers and gets
a bidirectional BWT index: the words before all occurrences of a phrase stand next to each other in one
index, the words after them in the other. From the interval of a phrase the intervals of all phrases
that are one word longer, on either side, follow with their counts. Enumerated up to the longest phrase
wanted, the counts of all shards are summed.

Only words that are frequent in the whole collection enter the indexes. A phrase is never more
frequent than its words, so no frequent phrase is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlake.llm.common import shard_count, whole_text, written

SHARD_BYTES = 12 << 20
NO_LANGUAGE = "und"
#: Kinds of bytes: part of a word, blank between words, end of a piece that no phrase crosses.
LETTER, BLANK, BREAK = 0, 1, 2
KINDS = np.zeros(256, dtype=np.uint8)
KINDS[list(b" \t")] = BLANK
KINDS[list(b".,;:!?\n\v\f\r")] = BREAK
LOWER = np.frombuffer(bytes(range(256)).lower(), dtype=np.uint8)
SHARD = pa.schema([("shard", pa.int64()), ("lang", pa.string()), ("word", pa.string()), ("number", pa.int32()),
                   ("n", pa.int64()), ("tokens", pa.binary())])
GRAMS = pa.schema([("bucket", pa.int64()), ("grams", pa.binary())])
#: Parts of the final ranking that are cut to its length before they meet.
RANKING_PARTS = 64


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of an Arrow array of texts in lower case, and the number of the piece that each is in."""
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]] if data else np.empty(0, np.uint8)
    kinds = KINDS[raw]
    letter = kinds == LETTER
    first = letter.copy()
    first[1:] &= ~letter[:-1]
    begins = np.zeros(len(raw) + 1, dtype=bool)  # of the texts
    begins[offsets - offsets[0]] = True
    first |= letter & begins[:-1]
    starts = np.flatnonzero(first)
    pieces = np.cumsum((kinds == BREAK) | begins[:-1], dtype=np.int32)[starts]
    ends = np.append(np.cumsum(letter, dtype=np.int32)[starts] - 1, letter.sum()).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(LOWER[raw[letter]]))
    return words, pieces


def _stored_shard(shard: int, rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """For each language of a shard, its words with their counts, and its texts as word numbers."""
    rows = rows.combine_chunks()
    langs = rows["lang"].combine_chunks().dictionary_encode()
    for code, lang in enumerate(langs.dictionary.to_pylist()):
        texts = rows["text"].filter(pa.array(langs.indices.to_numpy() == code)).combine_chunks()
        words, pieces = split_words(texts)
        coded = words.dictionary_encode()
        tokens = coded.indices.to_numpy().astype(np.int32) + 1
        counts = np.bincount(tokens, minlength=len(coded.dictionary) + 1)[1:]
        ends = np.flatnonzero(np.diff(pieces)) + 1
        tokens = np.insert(tokens, ends, 0)
        yield pa.RecordBatch.from_arrays([
            pa.array(np.full(len(counts), shard)), pa.repeat(pa.scalar(lang, pa.string()), len(counts)), coded.dictionary,
            pa.array(np.arange(1, len(counts) + 1, dtype=np.int32)), pa.array(counts, pa.int64()), pa.nulls(len(counts), pa.binary())], schema=SHARD)
        yield pa.RecordBatch.from_pylist([{"shard": shard, "lang": lang, "tokens": packed(tokens[None, :])}], schema=SHARD)


def store_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut one task's documents into shards. A shard is named by the task's place and its own."""
    held, size, shard = [], 0, TaskContext.get().partitionId() << 32
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            part = batch.slice(start, 1000)
            held.append(part)
            size += part["text"].nbytes
            if size >= SHARD_BYTES:
                yield from _stored_shard(shard, pa.Table.from_batches(held))
                held, size, shard = [], 0, shard + 1
    if held:
        yield from _stored_shard(shard, pa.Table.from_batches(held))


def packed(columns: np.ndarray) -> bytes:
    """Compress rows of 32-bit integers. Bytes of the same weight stand together, as they vary alike."""
    raw = np.ascontiguousarray(columns, dtype="<i4").view(np.uint8).reshape(columns.shape[0], -1, 4)
    plain = np.array(columns.shape, dtype="<i8").tobytes() + raw.transpose(0, 2, 1).tobytes()
    return len(plain).to_bytes(8, "little") + pa.Codec("zstd").compress(plain, asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    plain = pa.Codec("zstd").decompress(data[8:], int.from_bytes(data[:8], "little"), asbytes=True)
    rows, length = np.frombuffer(plain[:16], dtype="<i8")
    raw = np.frombuffer(plain, dtype=np.uint8, offset=16).reshape(rows, 4, length)
    return np.ascontiguousarray(raw.transpose(0, 2, 1)).view("<i4")[:, :, 0]


def sorted_places(*keys: np.ndarray) -> np.ndarray:
    """Order of rows by 32-bit numbers, the first key first. Halves of a key are sorted in linear time."""
    order = np.arange(len(keys[0]))
    for key in reversed(keys):
        order = order[np.argsort(key.astype(np.uint16)[order], kind="stable")]
        if key.max(initial=0) >= 1 << 16:
            order = order[np.argsort((key >> 16).astype(np.uint16)[order], kind="stable")]
    return order


class WordIndex:
    """A bidirectional BWT index over word numbers; 0 parts the pieces.

    A phrase is a pair of intervals of one size: among the places of the text sorted by the words that
    follow, and among those sorted by the words that came before. To count phrases of up to ``longest`` words,
    the one that gives the last word is sorted by ``longest`` - 1 words and the other by one word less.
    """

    def __init__(self, tokens: np.ndarray, longest: int):
        self.longest = longest
        self.words, numbers = np.unique(np.concatenate([[0], tokens, [0]]), return_inverse=True)
        self.size = len(self.words)
        text = numbers.astype(np.int32)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=self.size))])
        last_left = longest % 2
        self.before = self._transformed(text, longest - 2 + last_left)
        self.after = self._transformed(text[::-1], longest - 1 - last_left)

    def _transformed(self, text: np.ndarray, depth: int) -> np.ndarray:
        """The word before each place, with the places sorted by the next ``depth`` words from there on."""
        return text[sorted_places(*[np.roll(text, -ahead) for ahead in range(max(depth, 1))]) - 1]

    def extended(self, phrases: np.ndarray, here: np.ndarray, there: np.ndarray, sizes: np.ndarray,
                 left: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All phrases that are one word longer, on the left or on the right, with their intervals.

        ``here`` are the intervals' starts in the index that knows the words on the wanted side, ``there``
        those in the other one. Inside its own interval there, a longer phrase stands behind those with
        smaller new words. Here it stands behind all earlier occurrences of its new word.
        """
        column = self.before if left else self.after
        phrase = np.repeat(np.arange(len(sizes)), sizes)
        word = column[np.arange(len(phrase)) + np.repeat(here - np.cumsum(sizes) + sizes, sizes)]
        found, counts = np.unique(phrase * self.size + word, return_counts=True)
        phrase, word = np.divmod(found, self.size)
        smaller = np.cumsum(counts) - counts
        inside = there[phrase] + smaller - smaller[np.searchsorted(phrase, phrase)]
        real = word > 0
        phrase, word = phrase[real], word[real]
        longer = np.column_stack([word, phrases[phrase]] if left else [phrases[phrase], word])
        behind = np.zeros(len(word), np.int64)
        if longer.shape[1] + 2 <= self.longest:  # else nobody asks for it
            order = np.argsort(column, kind="stable")
            ranks = column[order].astype(np.int64) * len(column) + order
            behind = np.searchsorted(ranks, word * len(column) + here[phrase])
        return longer, behind, inside[real], counts[real]

    def phrases(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All phrases of two words and more with their counts, one length after the other."""
        found = np.arange(1, self.size)[:, None]
        forward = backward = self.first[1:-1]
        counts = self.first[2:] - forward
        for length in range(2, self.longest + 1):
            if length % 2:
                found, forward, backward, counts = self.extended(found, forward, backward, counts, left=True)
            else:
                found, backward, forward, counts = self.extended(found, backward, forward, counts, left=False)
            yield self.words[found], counts


def _bucket(grams: np.ndarray, buckets: int) -> np.ndarray:
    """Deals phrases (columns) out to buckets by a hash."""
    key = np.zeros(grams.shape[1], dtype=np.uint64)
    for row in grams:
        key = (key ^ row.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(31)
    return (key % np.uint64(buckets)).astype(np.int64)


def _counted_phrases(longest: int, buckets: int):
    """Index a shard and list its phrases, packed by bucket: a row for each word's place, then counts."""
    def count(texts: pa.Table, known: pa.Table) -> pa.Table:
        tokens = [np.zeros(1, np.int32)]
        for lang, data in zip(texts["lang"].to_pylist(), texts["tokens"].to_pylist()):
            own = known.filter(pc.equal(known["lang_of"], lang))
            own_tokens = unpacked(data)[0]
            ids = np.zeros(own_tokens.max(initial=0) + 1, dtype=np.int32)
            ids[own["number"].to_numpy()] = own["id"].to_numpy()
            tokens += [ids[own_tokens], np.zeros(1, np.int32)]
        joined = np.concatenate(tokens)
        joined = joined[(joined > 0) | np.append(True, joined[:-1] > 0)]  # one 0 between pieces is enough
        out = []
        for grams, counts in WordIndex(joined, longest).phrases():
            table = np.zeros((longest + 1, len(grams)), dtype=np.int32)
            table[:grams.shape[1]], table[-1] = grams.T, counts
            bucket = _bucket(table[:-1], buckets)
            order = sorted_places(bucket)
            table, bucket = table[:, order], bucket[order]
            starts = np.flatnonzero(np.diff(bucket, prepend=-1))
            parts = np.split(table, starts[1:], axis=1) if len(starts) else []
            out.append(pa.table([pa.array(bucket[starts]), pa.array(map(packed, parts), pa.binary())], schema=GRAMS))
        return pa.concat_tables(out) if out else GRAMS.empty_table()
    return count


def _summed_phrases(longest: int, least: int):
    """Add up the shards' counts of one bucket's phrases and keep the frequent ones."""
    def total(rows: pa.Table) -> pa.Table:
        table = np.concatenate([unpacked(g) for g in rows["grams"].to_pylist()], axis=1)
        table = table[:, sorted_places(*table[:-1])]
        new = np.append(True, (table[:-1, 1:] != table[:-1, :-1]).any(axis=0))
        starts = np.flatnonzero(new)
        counts = np.add.reduceat(table[-1].astype(np.int64), starts)
        frequent = counts >= least
        grams = table[:-1, starts[frequent]].T
        lengths = (grams > 0).sum(axis=1)
        ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        return pa.table({"words": pa.ListArray.from_arrays(pa.array(ends), pa.array(grams[grams > 0], pa.int32())),
                         "n": pa.array(counts[frequent])})
    return total


def _numbered(words: DataFrame, parts: int) -> DataFrame:
    """Give every row an ``id`` from 1 on without a gap: counts of hashed parts, then places inside them."""
    parted = written(words.withColumn("part", F.pmod(F.xxhash64("lang", "word"), F.lit(parts))))
    before = parted.groupBy("part").count().selectExpr("part", "sum(count) over (order by part) - count as before")
    return written(parted.join(before, "part").selectExpr(
        "lang", "word", "n", "cast(before + row_number() over (partition by part order by lang, word) as int) as id"))


def count_phrases(documents: DataFrame, longest: int = 3, least: int = 10) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Frequent words and phrases of each language.

    Returns three tables: (lang, total) with all word occurrences; the words (id, lang, word, n); and the
    phrases (words, n) of two to ``longest`` words, as arrays of word ids. Words and phrases occur ``least``
    times or more.
    """
    spark = documents.sparkSession
    texts = documents.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), whole_text().alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = written(texts.mapInArrow(store_shards, "shard bigint, lang string, word string, number int, n bigint, tokens binary"))
    local = shards.filter("number is not null").select("shard", "lang", "word", "number", "n")
    buckets = shard_count(spark, size, 8 << 20, 1)
    words = _numbered(local.groupBy("lang", "word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least), buckets)
    known = local.drop("n").join(words.select("lang", "word", "id"), ["lang", "word"]).select(
        F.col("shard").alias("indexed"), F.col("lang").alias("lang_of"), "number", "id")
    grams = (shards.filter("number is null").select("shard", "lang", "tokens").groupBy("shard")
             .cogroup(known.groupBy("indexed")).applyInArrow(_counted_phrases(longest, buckets), "bucket bigint, grams binary"))
    phrases = written(grams.groupBy("bucket").applyInArrow(_summed_phrases(longest, least), "words array<int>, n bigint"))
    return local.groupBy("lang").agg(F.sum("n").alias("total")), words, phrases


def _cut_scores(phrases: DataFrame, parts: DataFrame) -> DataFrame:
    """(words, n, l, r, score) by the cut with the lowest score: n * n against l * r, in millionths."""
    cuts = phrases.select("words", "n", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("words", "n", "k", F.slice("words", F.lit(1), F.col("k")).alias("left"),
                       F.slice("words", F.col("k") + 1, F.size("words") - F.col("k")).alias("right"))
    both = (cuts.join(parts.select(F.col("words").alias("left"), F.col("n").alias("l")), "left")
            .join(parts.select(F.col("words").alias("right"), F.col("n").alias("r")), "right"))
    # Products of three counts pass 64 bits.
    score = F.expr("(cast(1000000 as decimal(7,0)) * cast(n as decimal(15,0)) * cast(n as decimal(15,0))) "
                   "div (cast(l as decimal(15,0)) * cast(r as decimal(15,0)))")
    lowest = both.groupBy("words", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return lowest.select("words", "n", "cut.l", "cut.r", "cut.score")


def _outside_longer(phrases: DataFrame, share: float) -> DataFrame:
    """Phrases that aren't mostly part of one and the same longer phrase."""
    longer = phrases.filter(F.size("words") > 2).withColumn("length", F.explode(F.sequence(F.lit(2), F.size("words") - 1)))
    inner = longer.select("n", F.explode(F.transform(
        F.sequence(F.lit(1), F.size("words") - F.col("length") + 1), lambda i: F.slice("words", i, F.col("length")))).alias("words"))
    most = inner.groupBy("words").agg(F.max("n").alias("inside"))
    return phrases.join(most, "words", "left").filter(F.col("inside").isNull() | (100 * F.col("inside") < F.lit(round(100 * share)) * F.col("n"))).drop("inside")


def find_phrases(documents: DataFrame, longest: int = 3, least: int = 10, share: float = 0.5, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much their parts attract each other.

    Returns lang, rank, phrase, a (its occurrences), l and r (those of its two parts), n (all words of the
    language) and score (a * a / (l * r) in millionths, for the cut where that is lowest). A phrase is left out
    if at least ``share`` of it lies inside one longer phrase. Null texts are empty; a null lang is
    ``und``. Rows that repeat a doc_id or a text count each. An empty table gives no rows.
    """
    totals, words, phrases = count_phrases(documents, longest, least)
    parts = phrases.unionByName(words.select(F.array("id").alias("words"), "n"))
    scored = written(_cut_scores(_outside_longer(phrases, share), parts).withColumn("key", F.monotonically_increasing_id()))
    spelled = (scored.select("key", F.posexplode("words").alias("place", "id")).join(words.select("id", "lang", "word"), "id")
               .groupBy("key").agg(F.first("lang").alias("lang"), F.sort_array(F.collect_list(F.struct("place", "word"))).alias("all")))
    named = scored.join(spelled, "key").select(
        "lang", F.array_join(F.col("all.word"), " ").alias("phrase"), F.col("n").alias("a"), "l", "r", "score")

    def ranked(rows: DataFrame, *group: str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("score"), F.desc("a"), "phrase"))
        return rows.withColumn("rank", rank.cast("bigint")).filter(F.col("rank") <= top)

    named = ranked(named.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(RANKING_PARTS))), "lang", "part").drop("rank", "part")
    return ranked(named, "lang").join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")

