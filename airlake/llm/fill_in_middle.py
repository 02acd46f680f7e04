"""Rearranging texts so that a language model learns to fill in what is missing in the middle.

A text is cut into prefix, middle and suffix at the bounds of its tokens: words of ASCII letters, and single
other characters. The middle moves to the end, behind marks that tell a model what each part is.

To find the cuts, each character is put into a class by how it begins a token, and the classes are stored as
a wavelet matrix: one row of bits for each binary digit of the class, the characters reordered by each digit
before the next row. Counting bits gives the number of characters of any class before any place, so the ranks
of the classes that begin a token add up to the number of tokens there. Bisection on that sum leads
to the place of any token.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlake.llm.common import text_slices, whole_text

PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
#: Classes of characters. All but the last begin a token.
SPACE, SYMBOL, FIRST_LETTER, NEXT_LETTER = range(4)
BEGINNINGS = (SPACE, SYMBOL, FIRST_LETTER)
#: Percent of texts that stay as they are, and of the others those with the suffix first.
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20


class WaveletMatrix:
    """Ranks of small numbers: how often one occurs before a place. Bits are counted 64 at a time."""

    def __init__(self, values: np.ndarray, digits: int):
        self.digits, self.rows, self.zeros = digits, [], []
        for digit in range(digits - 1, -1, -1):
            bits = (values >> digit & 1).astype(bool)
            words = np.packbits(np.append(bits, np.zeros(64 - len(bits) % 64, bool)), bitorder="little").view("<u8")
            before = np.cumsum(np.bitwise_count(words), dtype=np.int64) - np.bitwise_count(words)
            self.rows.append((words, before))
            self.zeros.append(int(len(bits) - bits.sum()))
            values = np.concatenate([values[~bits], values[bits]])

    def rank(self, value: int, places: np.ndarray) -> np.ndarray:
        """Occurrences of ``value`` before each place."""
        start = np.zeros(1, dtype=np.int64)
        for digit, (words, before), zeros in zip(range(self.digits - 1, -1, -1), self.rows, self.zeros):
            def ones(at: np.ndarray) -> np.ndarray:
                word, bit = at >> 6, (at & 63).astype(np.uint64)
                return before[word] + np.bitwise_count(words[word] & ((np.uint64(1) << bit) - np.uint64(1)))

            if value >> digit & 1:
                places, start = zeros + ones(places), zeros + ones(start)
            else:
                places, start = places - ones(places), start - ones(start)
        return places - start


def character_classes(text: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Class of each code point; ``begins`` are the places where texts begin."""
    letter = ((text | 32) >= ord("a")) & ((text | 32) <= ord("z"))
    follows = np.append(False, letter[:-1])[:len(text)]
    follows[begins[begins < len(text)]] = False
    space = (text == 32) | ((text >= 9) & (text <= 13))
    return np.where(letter, np.where(follows, NEXT_LETTER, FIRST_LETTER), np.where(space, SPACE, SYMBOL)).astype(np.uint8)


class TokenBounds:
    """Counts the tokens of many texts at once, and finds where they begin."""

    def __init__(self, texts: list[str]):
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), dtype="<u4")
        self.ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
        self.begins = self.ends - [len(t) for t in texts]
        self.classes = WaveletMatrix(character_classes(code_points, self.begins), 2)
        self.before = self.tokens_before(self.begins)
        self.counts = self.tokens_before(self.ends) - self.before

    def tokens_before(self, places: np.ndarray) -> np.ndarray:
        return sum(self.classes.rank(c, places) for c in BEGINNINGS)

    def cut_after(self, tokens: np.ndarray) -> np.ndarray:
        """For each text, the characters that so many of its first tokens take up."""
        low, high = self.begins.copy(), self.ends.copy()
        while (low < high).any():  # the last place that has no more tokens before it
            middle = (low + high + 1) >> 1
            fits = self.tokens_before(middle) - self.before <= tokens
            low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
        return low - self.begins


def _rearranged(text: str, cuts: tuple[int, int], form: str) -> str:
    prefix, middle, suffix = text[:cuts[0]], text[cuts[0]:cuts[1]], text[cuts[1]:]
    if form == "psm":
        return f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
    return f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"


def _transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        first = 0
        for part in text_slices(batch["text"]):
            rows = batch.slice(first, len(part))
            texts = part.to_pylist()
            bounds = TokenBounds(texts)
            draws = [rows[f"draw{i}"].to_numpy() % (bounds.counts + 1) for i in (1, 2)]
            cuts = np.column_stack([bounds.cut_after(np.minimum(*draws)), bounds.cut_after(np.maximum(*draws))])
            forms = rows["form"].to_pylist()
            plain = np.array([f == "plain" for f in forms])
            yield pa.RecordBatch.from_arrays([
                rows["doc_id"], pa.array(bounds.counts), rows["form"], pa.array(cuts[:, 0], mask=plain), pa.array(cuts[:, 1] - cuts[:, 0], mask=plain),
                pa.array([t if f == "plain" else _rearranged(t, c, f) for t, c, f in zip(texts, cuts.tolist(), forms)], pa.string())],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])
            first += len(part)


def fill_in_middle(documents: DataFrame, seed: int = 1) -> DataFrame:
    """Every text with its middle moved to the end.

    Returns doc_id, n (tokens), form, prefix_chars and middle_chars (code points), and output. Forms are
    ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) and ``plain``, a text left as it is, whose cuts are
    null. A tenth of the texts stay plain, and all that are empty or hold one of the marks. Cuts and form
    depend on ``seed`` and doc_id alone, so rows that repeat a doc_id draw the same numbers. Null texts
    are empty; a null doc_id draws like an empty one.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("bigint") for i in range(4)]
    text = whole_text()
    marked = (text == "") | F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    form = (F.when(marked | (draws[2] % 100 >= 100 - PLAIN_PERCENT), "plain")
            .when(draws[3] % 100 < SUFFIX_FIRST_PERCENT, "spm").otherwise("psm"))
    return documents.select("doc_id", text.alias("text"), draws[0].alias("draw1"), draws[1].alias("draw2"), form.alias("form")).mapInArrow(
        _transform, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string")


def original_text(output: Column | str = "output", form: Column | str = "form") -> Column:
    """The text that an output was made of. Texts with marks of their own stay plain, so none is mistaken."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, "|".join(MARKS), -1)
    return F.when(form == "plain", output).when(
        form == "psm", F.concat(parts[1], parts[3], parts[2])).otherwise(F.concat(parts[2], parts[3], parts[1]))
