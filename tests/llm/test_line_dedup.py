"""Repeated runs of lines: made-up texts that share passages of several lines."""

import random
from collections import Counter

from scoutlens.llm import line_dedup

LONG = [f"line number {k} of a passage" for k in range(40)]


def kept_lines(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_lines string, hash int")
    got = line_dedup.remove_repeats(docs)
    assert got.columns == docs.columns
    return {r.doc_id: r.text for r in got.collect()}


def test_passage_goes_wherever_it_stands(spark):
    first = "\n".join(["my own start", *LONG, "my own end"])
    second = "\n".join(["other", "lines", "come first", *LONG, "and other ends"])
    got = kept_lines(spark, [(1, first, "a", 1), (2, second, "b", 2), (3, second, "c", 3)])
    assert got[1] == first
    left = got[2].split("\n")
    assert {"other", "lines", "and other ends"} <= set(left)
    assert len(left) < 4 + 10  # only chunks that reach over the passage's edges stay
    assert not (Counter(left) - Counter(second.split("\n")))
    assert "line number 20 of a passage" not in got[2]
    assert len([line for line in got[3].split("\n") if line]) <= 1


def test_odd_rows(spark):
    same = "one\ntwo\nthree\nfour\nfive\nsix\nseven"
    rows = [(1, None, "a", 1), (2, "", "b", 2), (3, "\n\n\n\n", "c", 3), (4, "\n\n\n\n", "d", 4), (None, same, "e", 5)]
    rows += [(6, same, "f", 6), (6, same, "f", 6), (7, "single line", "g", 7), (8, "single line", "h", 8)]
    got = kept_lines(spark, rows)
    assert got == {r[0]: r[1] for r in rows}  # blank or single lines, one document's own copies and open ids all stay
    assert line_dedup.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_repeat_inside_one_document(spark):
    text = "\n".join(LONG + LONG + LONG)
    left = kept_lines(spark, [(1, text, "a", 1)])[1].split("\n")
    assert set(left) == set(LONG)
    assert len(left) < 2 * len(LONG)


def test_short_runs_between_other_lines(spark):
    """Every run of two lines or more goes, also if it is part of a longer one."""
    rows = [(0, "\n".join(LONG))]
    for k in range(38):
        rows.append((1 + k, "\n".join([f"before {k}", *LONG[k : k + 2 + k % 3], "", f"after {k}"])))
    rows.append((100, "before 100\nline number 7 of a passage\nafter 100"))
    rows.append((101, "\n" + "\n\n".join(LONG[:5]) + "\n\n"))
    got = kept_lines(spark, [(i, text, "a", 1) for i, text in rows])
    assert got == {**dict(rows), **{1 + k: f"before {k}\nafter {k}" for k in range(38)}, 101: ""}


def test_equal_lines_in_a_row(spark):
    rows = [(1, "same\nsame\nsame", "a", 1), (2, "\n".join(["other"] * 6), "b", 2)]
    assert kept_lines(spark, rows) == {1: "same\nsame\nsame", 2: "other\nother"}


def by_hand(rows):
    """Goes through all lines in order and cuts each pair that stood before without overlap."""
    seen, kept = {}, {}
    for doc_id, text in sorted(rows):
        lines, cut = text.split("\n"), set()
        for k, pair in enumerate(zip(lines[:-1], lines[1:], strict=True)):
            first = seen.setdefault(pair, (doc_id, k))
            if first[0] != doc_id or k > first[1] + 1:
                cut |= {k, k + 1}
        kept[doc_id] = "\n".join(line for k, line in enumerate(lines) if k not in cut)
    return kept


def test_same_as_a_search_by_hand(spark):
    """Made-up texts of passages that overlap, stand side by side, repeat and are cut short."""
    draw = random.Random(7)
    rows = []
    for doc_id in range(150):
        lines = []
        for part in range(draw.randint(1, 5)):
            start = draw.randrange(len(LONG) - 1)
            lines += LONG[start : start + draw.randint(1, 25)] if draw.random() < 0.4 else [f"own {doc_id} {part} {n}" for n in range(3)]
        rows.append((doc_id, "\n".join(lines)))
    rows.append((150, "\n".join(f"very long text, line {n % 9000}" for n in range(20_000))))
    assert kept_lines(spark, [(i, text, "a", 1) for i, text in rows]) == by_hand(rows)


def test_whole_chunks_go_first(spark):
    """A repeated passage is found as chunks, which stand at the same lines whatever comes before."""
    rows = [(1, "\n".join(LONG)), (2, "\n".join(["above", "it", *LONG]))]
    chunks = line_dedup._places(spark.createDataFrame(rows, "doc_id long, text string")).where("place.length > 2").collect()
    one, two = ({r.hash for r in chunks if r.place.doc_id == doc_id} for doc_id in (1, 2))
    assert len(one & two) >= len(one) - 2 > 1
