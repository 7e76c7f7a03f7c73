"""Measures against a plain count over made-up texts; limits that follow language and source."""

import random
import re

from scoutlens.llm import quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text):
    text = text or ""
    words = WORD.findall(text)
    windows = {}
    for k in range(len(words) - 2):
        windows.setdefault(tuple(words[k : k + 3]), []).append(k)
    repeated = {k + d for places in windows.values() if len(places) > 1 for k in places for d in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_measures(spark):
    rng = random.Random(4)
    parts = ["a", "bé", "c#", "\n", "\n", "d|<", "\t", " ", "\x0b", "日本", " ", "e", "f"]
    texts = [rng.choice([" ", "\n"]).join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(300)]
    texts += [None, "", "\n\n", "one two", "a b c a b c", "same " * 30_000]
    docs = spark.createDataFrame([(i, t, None, "s") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    got = {r.doc_id: r for r in quality_rules.judged(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert tuple(got[i][name] for name in quality_rules.MEASURES) == counted(text), text
        assert got[i].base_failed == (got[i].n_words < 50 or 100 * got[i].n_repeat_words > 50 * got[i].n_words)
        assert not (got[i].base_failed and got[i].kept)


def test_limits_follow_the_source(spark):
    """Code-like signs are normal in one made-up source and out of line in the other."""
    rng = random.Random(5)
    words = [f"word{k}" for k in range(500)]

    def text(share):
        return " ".join(rng.choice(words) + ("<>" if rng.random() < share else "") for _ in range(80))

    rows = [(i, text(0.5), "en", "code") for i in range(300)] + [(1000 + i, text(0), "en", "prose") for i in range(300)]
    rows.append((5000, text(0.5), "en", "prose"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert [r.doc_id for r in quality_rules.judged(docs).where("not kept").collect()] == [5000]
    assert quality_rules.judged(docs.limit(0)).count() == 0


def test_source_with_many_bad_texts(spark):
    """Made-up markup leftovers are out of line also where they are two fifths of a source."""
    rng = random.Random(6)
    rows = [(i, " ".join(f"word{rng.randrange(500)}" + "<>" * (i % 5 < 2) for _ in range(80)), "en", "s") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in quality_rules.judged(docs).where("kept").collect()} == {i for i in range(300) if i % 5 >= 2}


def test_small_source_has_its_own_say(spark):
    """Texts with many signs, as made up here, are normal for their source whether it has 150 documents or 300."""
    rng = random.Random(7)
    rows = [(i, " ".join(f"word{rng.randrange(500)}" + "<>" * (i < 300 and k % 2) for k in range(80))) for i in range(1300)]
    for size in (150, 300):
        some = [(i, text, "en", "code" if i < 300 else "prose") for i, text in rows if i < size or i >= 300]
        docs = spark.createDataFrame(some, "doc_id long, text string, lang string, source string")
        assert quality_rules.judged(docs).where("not kept").count() == 0
