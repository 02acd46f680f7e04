"""All credentials here are made up for the test."""

import random
import re

from airlake.llm.secrets import find_secrets

ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def known_forms(text):
    text = text or ""
    return sorted([("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
                  + [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
                  + [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
                  key=lambda s: (s[1], ["assign", "access", "hex"].index(s[0])))


def test_known_forms_are_found_where_they_stand(documents):
    key, digits = "AKIA" + "Q7" * 8, "0123456789abcdef" * 2
    texts = [None, "", "é😀 password=abcdef, TOKEN : 'x.y/z=='", f"token={digits} {digits}", f"x{key} {key}0 AKIA12 AKIAAKIA{'B' * 13}",
             "secret:token:abcdefg secret=abc", "api_key=api_key=abcdef apikey:\n123456", "Secret  =  \"a-b_c.d", "password=12345",
             "filler words " * 9000 + "passwd:last-one", "a" * 24, "token=" * 40]
    found = find_secrets(documents(list(enumerate(texts)))).collect()
    assert {r.doc_id: [tuple(s) for s in r.found if s.kind != "random"] for r in found} == {i: known_forms(t) for i, t in enumerate(texts)}


def test_random_strings_are_told_from_long_words(documents):
    r = random.Random(5)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    keys = ["".join(r.choices(letters, k=40)) for _ in range(20)]
    words = ["internationalisationwork", "some_function_name_in_code", "DonaudampfschifffahrtsGesellschaft", "============================",
             "zzzzzzzzzzzzzzzzzzzzzzzzzzzzz", "path/to/some/other/folder/here", "-----------------------------"]
    rows = [(i, f"key {k} end") for i, k in enumerate(keys)] + [(100 + i, f"word {w} end") for i, w in enumerate(words)]
    found = {r.doc_id: [tuple(s) for s in r.found] for r in find_secrets(documents(rows)).collect()}
    assert sum(found[i] == [("random", 4, 44)] for i in range(20)) >= 18
    assert all(not found[100 + i] for i in range(len(words)))


def test_odd_tables(documents):
    assert find_secrets(documents([])).count() == 0
    twice = find_secrets(documents([(None, "token=abcdef"), (None, "token=abcdef")])).collect()
    assert [[tuple(s) for s in r.found] for r in twice] == [[("assign", 0, 12)]] * 2
