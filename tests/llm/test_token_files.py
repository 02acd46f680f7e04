import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from airlake.llm.common import shared_folder
from airlake.llm.token_files import read_token_files, write_token_files


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def round_trip(spark, docs, tokenizer_file):
    folder = shared_folder(spark)
    write_token_files(docs, folder if "://" in folder else f"file://{folder.removeprefix('file:')}", tokenizer_file, end_id=2)
    return [(r.doc_id, r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) for r in read_token_files(spark, folder).collect()]


def test_files_hold_the_tokens_of_whole_texts_in_order(spark, documents, prose, tokenizer_file):
    texts = ["It's 'Twas DON'T <|endoftext|> a<|ENDOFTEXT|>", "É, É. é!  x y", None, "", "  \n", "a.b,c;;d..!?e'.", "x='s\".' 12.5%",
             "İstanbul, ǅ. \U0001f600!", "word " * 60_000, prose(3000, 4), "«été», naïve: œuvre."]
    rows = [(50 - 3 * i, t) for i, t in enumerate(texts)]
    encoder = Tokenizer.from_file(tokenizer_file)
    expected, start = [], 0
    for doc_id, text in sorted(rows):
        ids = encoder.encode(text or "", add_special_tokens=False).ids + [2]
        expected.append((doc_id, start, len(ids), ids))
        start += len(ids)
    assert sorted(round_trip(spark, documents(rows), tokenizer_file)) == expected


def test_null_and_repeated_ids(spark, documents, tokenizer_file):
    found = round_trip(spark, documents([(7, "b"), (None, "c"), (7, "a"), (7, "a")]), tokenizer_file)
    assert [(i, start, n) for i, start, n, _ in sorted(found, key=lambda r: r[1])] == [(None, 0, 2), (7, 2, 2), (7, 4, 2), (7, 6, 2)]
    assert round_trip(spark, documents([]), tokenizer_file) == []
