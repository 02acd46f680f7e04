from pyspark.sql import functions as F

from airlake.llm.line_dedup import remove_repeated_lines


def brute_force(rows):
    """Texts by row, after later copies of three-line windows with a word in them are removed."""
    lines = [(text or "").split("\n") for _, text in rows]
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0] is not None, rows[i][0] or 0))
    seen, cleaned = set(), {}
    for i in order:
        covered = set()
        for p in range(len(lines[i]) - 2):
            window = tuple(lines[i][p:p + 3])
            if window in seen and "".join(window).strip():
                covered |= {p, p + 1, p + 2}
            seen.add(window)
        cleaned[i] = rows[i][1] if not covered else "\n".join(x for p, x in enumerate(lines[i]) if p not in covered)
    return [(rows[i][0], cleaned[i]) for i in range(len(rows))]


def test_later_copies_go_and_first_ones_stay(documents):
    passage = "a shared line\nanother one\nand a third\nand a fourth"
    rows = [(5, f"start\n{passage}\nend"), (2, f"{passage}\ntail"), (9, passage), (7, "a shared line\nanother one"), (1, None), (3, ""),
            (4, "x\nx\nx\nx\nx\ny"), (6, "\n\n\n\n"), (11, "gamma\n\n\n\ndelta"), (12, "eps\n \n\t\n\nzeta"), (13, "eta\n \n\t\n\ntheta"), (8, f"p\n{passage}\nq\n{passage}\nr"), (10, "k\n" * 5000), (None, "and a third\nand a fourth\nnew")]
    found = remove_repeated_lines(documents(rows))
    assert sorted([(r.doc_id, r.text) for r in found.collect()], key=str) == sorted(brute_force(rows), key=str)
    counts = {r.doc_id: (r.n_lines, r.removed_lines) for r in found.collect()}
    assert counts[5] == (6, 4) and counts[2] == (5, 0) and counts[1] == (1, 0)


def test_repeated_rows_clashing_columns_and_empty_tables(documents):
    docs = documents([(1, "a\nb\nc"), (1, "a\nb\nc"), (2, "a\nb\nc\nd")]).withColumn("n_lines", F.lit("old")).withColumn("position", F.lit(0))
    found = remove_repeated_lines(docs)
    assert sorted((r.doc_id, r.text, r.n_lines, r.position) for r in found.collect()) == [(1, "a\nb\nc", 3, 0), (1, "a\nb\nc", 3, 0), (2, "d", 4, 0)]
    assert remove_repeated_lines(documents([])).count() == 0


def test_passages_within_long_lines_and_whole_short_texts(documents):
    a, b, c = "The first sentence is about a river.", "The second one tells of two old boats!", "Who would have thought of a third one?"
    docs = documents([(1, f"{a} {b} {c} It ends here."), (2, f"Something else opens this other text. {a} {b} {c} Then more."),
                      (3, f"A line that stands before all of it.\n{a} {b} {c} Another end."), (4, "one line\nand another"), (5, "one line\nand another"),
                      (6, "one line"), (7, " "), (8, " "), (9, f"{a} {b}\n{c}")])
    found = {r.doc_id: (r.text, r.removed_lines) for r in remove_repeated_lines(docs).collect()}
    assert found == {1: (f"{a} {b} {c} It ends here.", 0), 2: ("Something else opens this other text. Then more.", 3),
                     3: ("A line that stands before all of it.\nAnother end.", 3), 4: ("one line\nand another", 0), 5: ("", 2),
                     6: ("one line", 0), 7: (" ", 0), 8: (" ", 0), 9: ("", 3)}
