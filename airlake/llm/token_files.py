"""Tokenised documents as flat binary files.

A folder of token files holds, for each partition of the documents in ascending doc_id order:

* ``part-N.ids``      all token ids, as unsigned little-endian integers of 2 or 4 bytes
* ``part-N.offsets``  where each document starts, and the end: 64-bit integers, one more than documents
* ``part-N.docs``     the doc_ids, as 64-bit integers (the smallest one stands for null)

``manifest`` is a small table with each partition's size and its base: the ids in all partitions
before it. Readers map the files into memory and add the base to the offsets.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airlake.llm.common import text_slices, whole_text

NO_ID = -2**63
MANIFEST = "part int, documents bigint, tokens bigint, id_bytes int"
DOCUMENT_BATCH = 2000
ENCODED_BYTES = 1 << 20


class WordEncoder:
    """Encodes texts word by word and remembers the words.

    Only for tokenizers that drop white space and lower-case the text, where a word's ids don't
    depend on its neighbours.
    """

    #: A letter or digit and the punctuation after it are always encoded apart.
    WORD_END = r"([0-9a-zß-öø-ÿ])([.,;:!?*%$&#])"
    LETTERS = re.compile("[a-zß-öø-ÿ]+")
    MOST_WORDS = 250_000

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.known: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def _learn(self, words: list[str]) -> None:
        """Encode new words. Those of letters alone end with their only word end, so many go at once."""
        letters = [w for w in words if self.LETTERS.fullmatch(w)]
        others = [w for w in words if not self.LETTERS.fullmatch(w)]
        for start in range(0, len(others), 10_000):
            part = others[start:start + 10_000]
            for word, e in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                self.known[word] = np.array(e.ids, dtype="<u4").tobytes()
        for start in range(0, len(letters), 10_000):
            part = letters[start:start + 10_000]
            lines = [" ".join(part[i:i + 50]) for i in range(0, len(part), 50)]
            ids = np.fromiter(chain.from_iterable(e.ids for e in self.tokenizer.encode_batch_fast(lines, add_special_tokens=False)), dtype="<u4")
            raw, begin = ids.tobytes(), 0
            for word, end in zip(part, (4 * (np.flatnonzero(self.ends_word[ids]) + 1)).tolist(), strict=True):
                self.known[word], begin = raw[begin:end], end

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and how many each text has."""
        if not pc.any(pc.match_substring(texts, "<|")).as_py():  # names of special tokens keep their case
            texts = pc.ascii_lower(texts)
        split = pc.ascii_split_whitespace(pc.replace_substring_regex(texts, self.WORD_END, r"\1 \2"))
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > self.MOST_WORDS:  # the words of this part are likely to come again
            self.known = {w: self.known[w] for w in distinct if w in self.known}
        pieces = list(map(self.known.get, distinct))
        if new := [i for i, piece in enumerate(pieces) if piece is None]:
            self._learn([distinct[i] for i in new])
            for i in new:
                pieces[i] = self.known[distinct[i]]
        ids = np.frombuffer(b"".join(pieces), dtype="<u4")
        size = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces)) // 4
        word = words.indices.to_numpy()
        sizes, starts = size[word], (np.cumsum(size) - size)[word]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        taken = np.arange(ends[-1]) + np.repeat(starts - ends[:-1], sizes)
        return ids[taken], np.diff(ends[split.offsets.to_numpy() - split.offsets[0].as_py()])


@cache
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder for each worker process, which keeps its words from task to task."""
    return WordEncoder(tokenizer_file)


def write_token_files(documents: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> None:
    """Encode every text and write the token files to a new folder.

    ``folder`` is a URI that all executors can write to, and ``end_id`` follows every document.
    Null and empty texts consist of the end id alone. Rows that repeat a doc_id are written each,
    in the order of their texts; null doc_ids come first. A task that is run again replaces its
    own files whole.
    """
    id_bytes = 2 if Tokenizer.from_file(tokenizer_file).get_vocab_size() <= 1 << 16 else 4

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        files, path = FileSystem.from_uri(folder)
        files.create_dir(path)
        names = [f"{path}/part-{task.partitionId():05d}.{kind}" for kind in ("ids", "offsets", "docs")]
        drafts = [f"{n}.{task.taskAttemptId()}" for n in names]
        ids_file, offsets_file, docs_file = (files.open_output_stream(d) for d in drafts)
        offsets_file.write(np.zeros(1, dtype="<i8").tobytes())
        documents = tokens = 0
        for batch in batches:
            docs_file.write(pc.fill_null(batch["doc_id"], NO_ID).to_numpy().astype("<i8").tobytes())
            documents += batch.num_rows
            for texts in text_slices(batch["text"], ENCODED_BYTES):
                ids, sizes = word_encoder(tokenizer_file).encode(texts)
                ids_file.write(np.insert(ids, np.cumsum(sizes), end_id).astype(f"<u{id_bytes}").tobytes())
                ends = tokens + np.cumsum(sizes + 1)
                offsets_file.write(ends.astype("<i8").tobytes())
                tokens = int(ends[-1])
            pa.default_memory_pool().release_unused()
        for f, draft, name in zip((ids_file, offsets_file, docs_file), drafts, names):
            f.close()
            files.move(draft, name)
        yield pa.RecordBatch.from_pylist(
            [{"part": task.partitionId(), "documents": documents, "tokens": tokens, "id_bytes": id_bytes}],
            pa.schema([("part", pa.int32()), ("documents", pa.int64()), ("tokens", pa.int64()), ("id_bytes", pa.int32())]))

    spark = documents.sparkSession
    parts = (documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), whole_text().alias("text"))
             .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
             .mapInArrow(write, MANIFEST).collect())  # one row for each partition
    parts.sort()
    bases = accumulate((p.tokens for p in parts), initial=0)
    spark.createDataFrame([(*p, base) for p, base in zip(parts, bases)], MANIFEST + ", base bigint").write.parquet(
        f"{folder}/manifest")


def _mapped(folder: str, name: str) -> pa.NativeFile:
    files, path = FileSystem.from_uri(f"{folder}/{name}")
    return pa.memory_map(path) if isinstance(files, LocalFileSystem) else files.open_input_file(path)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a folder of token files.

    Returns doc_id, start (the ids of all documents before it), n_tokens and ids, a binary of
    little-endian unsigned 32-bit integers.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for p in (p for batch in batches for p in batch.to_pylist() if p["documents"]):
            with (_mapped(folder, f"part-{p['part']:05d}.ids") as ids, _mapped(folder, f"part-{p['part']:05d}.docs") as docs,
                  _mapped(folder, f"part-{p['part']:05d}.offsets") as offsets):
                for first in range(0, p["documents"], DOCUMENT_BATCH):
                    n = min(DOCUMENT_BATCH, p["documents"] - first)
                    doc_ids = np.frombuffer(docs.read_at(8 * n, 8 * first), dtype="<i8")
                    at = np.frombuffer(offsets.read_at(8 * (n + 1), 8 * first), dtype="<i8")
                    size = p["id_bytes"]
                    flat = np.frombuffer(ids.read_at(int(at[-1] - at[0]) * size, int(at[0]) * size), dtype=f"<u{size}")
                    wide, ends = flat.astype("<u4").tobytes(), (4 * (at - at[0])).tolist()
                    yield pa.RecordBatch.from_arrays([
                        pa.array(doc_ids, mask=doc_ids == NO_ID), pa.array(at[:-1] + p["base"]), pa.array(np.diff(at)),
                        pa.array([wide[a:b] for a, b in zip(ends, ends[1:])], pa.binary())], schema=schema)

    manifest = spark.read.parquet(f"{folder}/manifest")
    return manifest.repartition(max(1, manifest.count()), "part").mapInArrow(
        read, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
