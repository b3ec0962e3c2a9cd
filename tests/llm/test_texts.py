"""Toxicity, language, benchmark leaks, licences and quotes on texts made up for the tests."""

import random

from pyspark.sql import functions as F

from tiplake.llm import language, leaks, licenses, quotes, toxicity
from tiplake.llm.words import word_codes

WORDS = [a + b + c for a in "bdfgklmnprst" for b in "aeiou" for c in ("n", "r", "lo", "mi")]


def test_only_letters_have_a_language():
    for text in ("½ ²", "①②", "12 !?", "\u0301", "", None):
        assert language.trigram_counts(text) is None
    assert language.trigram_counts("हिन्दी").sum() == 6  # marks do not cut the word


def prose(rng, words, vocabulary=WORDS):
    return " ".join(rng.choices(vocabulary, k=words))


def test_toxicity_of_held_out_texts(spark):
    rng, insults = random.Random(2), ["vileword", "badword", "meanword"]  # made-up insults
    rows, labels = [], []
    for i in range(600):
        words = prose(rng, rng.randrange(20, 200)).split()
        if i % 4 == 0:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(insults))
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 4 == 0)))
    odd = [(9001, None), (9002, ""), (9003, "?!"), (None, "vileword badword"), (9004, prose(rng, 50_000))]
    docs = spark.createDataFrame([(*r, 1) for r in rows + odd], "doc_id long, text string, toxic int")
    known = spark.createDataFrame([*labels, (9001, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.fit(docs, known.where("doc_id % 3 != 1 or doc_id is null"))
    got = {r.doc_id: r.score for r in docs.select("doc_id", toxicity.toxicity(model, docs).alias("score")).collect()}
    held_out = [(got[i], toxic) for i, toxic in labels if i % 3 == 1]
    assert sum((score >= 0.7) == bool(toxic) for score, toxic in held_out) > 0.98 * len(held_out)
    assert got[None] > 0.7 and max(got[9001], got[9002], got[9003], got[9004]) < 0.7
    assert all(0 <= s <= 1 for s in got.values())
    blank = toxicity.fit(docs, known.where(F.lit(False)))
    assert {r[0] for r in docs.select(toxicity.toxicity(blank, docs)).collect()} == {0.0}


def test_language_of_held_out_texts(spark):
    rng = random.Random(4)
    known = {"aa": [w for w in WORDS if w[0] in "bdfg"], "bb": [w for w in WORDS if w[0] in "klmn"], "cc": ["é" + w for w in WORDS[:60]]}
    rows = [(i, prose(rng, rng.randrange(5, 120), known[lang]).title(), lang) for i, lang in enumerate(sorted(known) * 80)]
    odd = [(900, None, "aa"), (901, "12 !? 34", "bb"), (902, prose(rng, 40, known["aa"]), None), (903, "жжж щщщ ыыы ъъъ " * 9, None)]
    docs = spark.createDataFrame([(*r, 0.5) for r in rows + odd], "doc_id long, text string, lang string, score double")
    model = language.fit(docs.where("doc_id % 5 != 0"))
    got = {r.doc_id: r.x for r in docs.select("doc_id", language.language(model, docs).alias("x")).collect()}
    held_out = [(got[i].lang, lang) for i, _, lang in rows if i % 5 == 0]
    assert sum(a == b for a, b in held_out) > 0.98 * len(held_out)
    assert [tuple(got[i]) for i in (900, 901)] == [("und", 0.0, True)] * 2
    assert got[902].lang == "aa" and got[903].rejected
    assert sum(got[i].rejected for i, *_ in rows) == 0
    none = language.fit(docs.where("doc_id < 0"))
    assert {r[0].lang for r in docs.select(language.language(none, docs)).collect()} == {"und"}


def test_texts_of_no_known_language_are_rejected(spark):
    rng = random.Random(5)
    known = {"aa": [w for w in WORDS if w[0] in "bdfg"], "bb": [w for w in WORDS if w[0] in "klmn"]}
    rows = [(i, prose(rng, rng.randrange(5, 200), known[lang]), lang) for i, lang in enumerate(sorted(known) * 150)]
    rows += [(1000 + i, "".join(rng.choices("qwxyzvjch ", k=300)), "aa") for i in range(3)]  # made-up noise with a wrong language
    model = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    unlike = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=400)) for _ in range(20)]
    unlike += [prose(rng, 80, [a + w + b for w in known["aa"][:40] for a in "aeiou" for b in "stk"]) for _ in range(20)]  # shares trigrams with a known one
    like = [prose(rng, words, known[lang]) for lang in known for words in (1, 2, 4, 8, 300) for _ in range(10)] + ["banbanban " * 200]
    assert model.predict(unlike)["rejected"].all()
    assert not model.predict(like)["rejected"].any()


def plain_alignment(item, passage):
    """Smith-Waterman, cell by cell."""
    table = [[0] * (len(passage) + 1) for _ in range(len(item) + 1)]
    for i, a in enumerate(item, 1):
        for j, b in enumerate(passage, 1):
            table[i][j] = max(0, table[i - 1][j - 1] + (2 if a == b else -1), table[i - 1][j] - 1, table[i][j - 1] - 1)
    return max(0.0, 1 - (2 * len(item) - max(map(max, table))) / (3 * len(item)))


def test_alignment_is_smith_waterman():
    rng = random.Random(6)
    for _ in range(200):
        a, b = ([rng.choice("abcd") for _ in range(rng.randrange(1, 15))] for _ in "ab")
        score, first, last = leaks.align(word_codes(" ".join(a)), word_codes(" ".join(b)))
        assert abs(score - plain_alignment(a, b)) < 1e-9
        assert abs(score - plain_alignment(a, b[first:last])) < 1e-9


def test_edited_copies_are_found_and_others_left(spark):
    rng = random.Random(8)
    items = [(i, prose(rng, rng.randrange(12, 60))) for i in range(40)]
    rows, want = [], set()
    for i in range(400):
        words = prose(rng, rng.randrange(0, 300)).split()
        if i % 4 == 0:
            item, text = rng.choice(items)
            copy = text.split()
            for _ in range(rng.randrange(0, len(copy) // 5 + 1)):  # replaced, lost and surplus words
                at, kind = rng.randrange(len(copy)), rng.randrange(3)
                copy[at:at + (kind != 2)] = [] if kind == 1 else ["edited"]
            at = rng.randrange(len(words) + 1)
            words[at:at] = copy
            if plain_alignment(text.split(), copy) >= 0.8:
                want.add((i, item))
        rows.append((i, " ".join(words).upper().replace(" ", ", ")))
    docs = spark.createDataFrame([(*r, 1) for r in [*rows, (900, None), (901, ""), (None, items[0][1])]], "doc_id long, text string, item_id int")
    bench = spark.createDataFrame([*items, (77, None), (78, "too short"), (0, items[0][1])], "item_id long, text string")
    for block_words in (1_000_000, 300):
        found = leaks.leaks(docs, bench, block_words=block_words).collect()
        assert {(r.doc_id, r.item_id) for r in found} >= want | {(None, 0)}
        assert {r.doc_id for r in found} == {i for i, _ in want} | {None}
        assert all(r.similarity >= 0.8 for r in found)
    kept = leaks.drop_leaks(docs, bench)
    assert kept.columns == docs.columns and kept.count() == docs.count() - len({i for i, _ in want})
    assert leaks.leaks(docs, bench.where("item_id < 0")).count() == 0


def test_search_finds_all_that_alignment_accepts(spark):
    """Every document is aligned with every item, at every kind of edit and up to the limit."""
    rng = random.Random(12)
    few = WORDS[:40]  # so that pairs of words are common
    items = [(i, prose(rng, rng.randrange(8, 45), few)) for i in range(12)]
    docs = [(0, " ".join(w + " more" * (k % 2) for k, w in enumerate(items[0][1].split())))]
    for i in range(1, 260):
        copy, kinds = rng.choice(items)[1].split(), rng.choice([(2,), (0,), (1,), (0, 1, 2)])
        for _ in range(rng.randrange(0, int(len(copy) * (0.9 if kinds == (2,) else 0.35)) + 1)):
            at, kind = rng.randrange(len(copy)), rng.choice(kinds)
            copy[at:at + (kind != 2)] = [] if kind == 1 else [rng.choice(few)]
        docs.append((i, " ".join([prose(rng, rng.randrange(60), few), *copy, prose(rng, rng.randrange(60), few)])))
    want = {(d, i) for d, text in docs for i, item in items if leaks.align(word_codes(item), word_codes(text))[0] >= 0.8}
    found = leaks.leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want and len(want) > 100


def test_licences_of_a_tree(spark):
    text = "def f():\n    return 1\n"
    files = [("a/LICENSE", "Released under the MIT License."), ("a/x.py", text), ("a/b/x.py", text), ("a/b/COPYING.txt", None),
             ("a/c/LICENSE", "Licensed under the Apache License,\nVersion 2.0"), ("a/c/d/e.py", text), ("top.py", text), (None, text),
             ("a/c/own.py", f"{text}# This file is licensed under the GNU General Public License, version 3.\n{text}"),
             ("z/story.txt", "The driver had a license to drive. " * 50), ("z/empty", ""), ("a/x.py", text)]
    table = spark.createDataFrame([(*f, "q") for f in files], "path string, text string, licence string")
    got = sorted(((r.path, r.licence, r.found_in) for r in licenses.licences(table).collect()), key=str)
    want = {"a/LICENSE": ("MIT", "a/LICENSE"), "a/x.py": ("MIT", "a/LICENSE"), "a/b/x.py": ("MIT", "a/LICENSE"), "a/b/COPYING.txt": ("MIT", "a/LICENSE"),
            "a/c/LICENSE": ("Apache-2.0", "a/c/LICENSE"), "a/c/d/e.py": ("Apache-2.0", "a/c/LICENSE"), "a/c/own.py": ("GPL-3.0", "a/c/own.py")}
    assert got == sorted([(p, *want.get(p, (None, None))) for p, _ in files], key=str)
    assert licenses.licences(table.where("path = 'no'")).count() == 0


def test_licences_in_usual_wordings(spark):
    gnu = ("# This {} is free software{} you can redistribute it and/or modify\n# it under the terms of the GNU {}General Public License as published by\n"
           "# the Free Software Foundation{} either version {} of the License, or\n# (at your option) any later version.\n")
    bsd = ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n"
           "1. Redistributions of source code must retain the above copyright notice.\n")
    clause = ("3. Neither the name of the copyright holder nor the names of its\n   contributors may be used to endorse or promote products derived from\n"
              "   this software without specific prior written permission.\n")
    want = [("MIT", "This project is released under the MIT License."), ("Apache-2.0", "This project is licensed under the Apache License 2.0"),
            ("GPL-3.0", gnu.format("program", ":", "", ",", "3")), ("GPL-2.0", gnu.format("program", ";", "", ";", "2")),
            ("LGPL-2.1", gnu.format("library", ";", "Lesser ", ";", "2.1")), ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE\n  Version 2.1, February 1999"),
            ("LGPL-2.0", "GNU LIBRARY GENERAL PUBLIC LICENSE\n  Version 2, June 1991"),
            ("BSD-2-Clause", bsd), ("BSD-3-Clause", bsd + clause), ("MPL-2.0", "// SPDX-License-Identifier: MPL-2.0"),
            (None, "This program is released under the license of its maker.")]
    rng = random.Random(3)
    files = [(f"{i}/x", f"{prose(rng, 30)}\n{text}\n{prose(rng, 30)}") for i, (_, text) in enumerate(want)]
    files += [(f"prose/{i}", prose(rng, 30)) for i in range(3_000)]
    got = {r.path: r.licence for r in licenses.licences(spark.createDataFrame(files, "path string, text string")).where("licence is not null").collect()}
    assert got == {f"{i}/x": licence for i, (licence, _) in enumerate(want) if licence}


def test_conversations_from_quotes(spark):
    # Made-up mail.
    messages = [(1, "Shall we meet?\nOn Monday perhaps."), (2, "On Tue, A wrote:\n> Shall we meet?\n> On Monday perhaps.\n\nYes."),
                (3, "> > Shall we meet?\n> > On Monday perhaps.\n> Yes.\n\nFine,\nat nine."), (4, "> on MONDAY, perhaps\nNo, Tuesday."),
                (5, "Shall we meet?\nOn Monday perhaps."), (6, "> Shall we meet?\n> On Monday perhaps.\nWho is this?"),
                (7, "> nobody said so\nStray."), (8, None), (None, "> Yes.\nLost id."), (9, "> 9 quotes itself\n9 quotes itself"), (3, "> > Shall we meet?\n> > On Monday perhaps.\n> Yes.\n\nFine,\nat nine.")]
    table = spark.createDataFrame([(*m, 0) for m in messages], "message_id long, text string, turn int")
    want = {(1, None, 1, 0, "Shall we meet?\nOn Monday perhaps."), (2, 1, 1, 1, "Yes."), (3, 2, 1, 3, "Fine,\nat nine."), (4, 1, 1, 2, "No, Tuesday."),
            (5, None, 5, 0, "Shall we meet?\nOn Monday perhaps."), (6, 5, 5, 1, "Who is this?"), (7, None, 7, 0, "Stray."), (8, None, 8, 0, ""),
            (None, None, None, None, "Lost id."), (9, None, 9, 0, "9 quotes itself")}
    for slice_rows in (100_000, 2):
        got = [tuple(r) for r in quotes.conversations(table, slice_rows).collect()]
        assert set(got) == want and len(got) == len(messages)
    assert quotes.conversations(table.where("message_id < 0")).count() == 0


def test_parents_by_rare_lines_and_deeper_levels(spark):
    # Made-up mail: greetings that all share, a lost reply, and conversations that run side by side.
    messages = [(1, "Hi all,\nwho has the keys?\nI need them."), (2, "Hi all,\nlunch is at one."), (3, "> Hi all,\n> who has the keys?\nHi all,\nI do."),
                (4, "> Hi all,\n> lunch is at one.\nHi all,\nI come."), (5, "> > Hi all,\n> > lunch is at one.\n> A reply that was lost.\nSo do I."),
                (6, "> > who has the keys?\n> Hi all,\n> I do.\nThanks.")]
    got = quotes.conversations(spark.createDataFrame(messages, "message_id long, text string")).collect()
    assert {r.message_id: r.parent_id for r in got} == {1: None, 2: None, 3: 1, 4: 2, 5: 2, 6: 3}
    assert {r.message_id: r.conversation_id for r in got} == {1: 1, 3: 1, 6: 1, 2: 2, 4: 2, 5: 2}


def test_a_long_line_of_replies(spark):
    rows = [(i, f"> word{i - 1}\nword{i}") for i in range(70)]
    got = quotes.conversations(spark.createDataFrame(rows, "message_id long, text string"), 16).collect()
    assert sorted((r.message_id, r.conversation_id, r.turn) for r in got) == [(i, 0, i) for i in range(70)]
