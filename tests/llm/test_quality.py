"""Quality measures against a plain count, and limits that follow their group."""

import random
import re
from collections import Counter

from tiplake.llm.quality import judge, measure

SCHEMA = "doc_id long, text string, lang string, source string, kept int, n_words string"


def plain(text):
    text = text or ""
    split = lambda x: re.findall(r"[^\x20\x09-\x0D]+", x)
    words, lines = split(text), [x for x in text.split("\n") if split(x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    count = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if count[w] > 1 for j in range(3)}
    return (len(words), sum(map(len, words)), len(repeated), len(lines), len(lines) - len(set(lines)),
            len(re.findall(r"[#*$%&|<>]", text)))


def test_counts_equal_a_plain_count(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choices(["a", "bé", "😀", " ", " ", "\n", "\t", "|", "\x0b", " ", "<x>"], k=rng.randrange(120))) for _ in range(300)]
    texts += [None, "", " ", "\n\n", "a", "a b", "a b c", "a b c a b c", "x " * 40_000, "q" * 100_000, " \n" * 5_000]
    docs = spark.createDataFrame([(i, t, None, "s", 1, "k") for i, t in enumerate(texts)], SCHEMA)
    for r in measure(docs).collect():
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_lines, r.n_dup_lines, r.n_symbols) == plain(texts[r.doc_id])


def test_limits_follow_language_and_source(spark):
    """Tables full of bars are usual in one source and odd in the others."""
    rng = random.Random(5)
    prose = lambda: " ".join("".join(rng.choices("abcdefgh", k=rng.randrange(2, 9))) for _ in range(90))
    bars = lambda: prose().replace(" ", " | ")
    rows = [(i, prose(), "en", f"site{i % 3}") for i in range(900)] + [(1000 + i, bars(), "en", "tables") for i in range(250)]
    rows += [(2000, bars(), "en", "site1"), (2001, bars(), "en", "rare"), (2002, prose(), "en", "rare"), (2003, prose(), None, None),
             (2004, None, "en", "site1"), (2005, "few words", "en", "site1"), (2006, "again and again " * 40, "en", "site1"),
             (2007, prose(), "en", "site1"), (2007, prose(), "en", "site1"), (None, prose(), "xx", "site1")]
    docs = spark.createDataFrame([(*r, 1, "k") for r in rows], SCHEMA)
    got = judge(docs)
    assert {r.doc_id for r in got.where("not kept").collect()} == {2000, 2001, 2004, 2005, 2006}
    assert {r.doc_id for r in got.where("base_failed").collect()} == {2004, 2005, 2006}
    assert got.count() == len(rows)
    assert judge(docs.where("doc_id < 0")).count() == 0
