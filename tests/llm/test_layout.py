"""Shards and packed sequences."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from tiplake.llm.packing import cut, pack, tokenizer
from tiplake.llm.queries import ranks_path
from tiplake.llm.sharding import even_cuts, minimax_cuts, shard_by_bytes


def shards_needed(sizes, capacity):
    count, free = 0, 0
    for size in sizes:
        if size > free:
            count, free = count + 1, capacity
        free -= size
    return count


@pytest.mark.parametrize("seed,pieces", [(1, 4), (2, 16), (3, 2048), (4, 3)])
def test_cuts_give_the_smallest_largest_shard(spark, seed, pieces):
    rng = random.Random(seed)
    sizes = [rng.choice([1, 5, 40, rng.randrange(1, 900)]) for _ in range(300)]
    groups = spark.createDataFrame(list(enumerate(sizes, 1)), "position long, size long").coalesce(1).cache()
    best = next(c for c in range(max(sizes), sum(sizes) + 1) if shards_needed(sizes, c) <= 8)
    ends = [0, *(c - 1 for c in minimax_cuts(groups, 8, pieces)), len(sizes)]
    assert ends == sorted(ends) and len(ends) == 9
    assert max(sum(sizes[a:b]) for a, b in zip(ends, ends[1:])) == best


@pytest.mark.parametrize("hot", [{0: 4000}, {150: 4000}, {299: 4000}, {40: 4000, 200: 2500}, {150: 9000, 151: 9000}])
def test_large_groups_leave_no_shard_empty(spark, hot):
    rng = random.Random(6)
    sizes = [hot.get(i, rng.randrange(1, 60)) for i in range(300)]
    groups = spark.createDataFrame(list(enumerate(sizes, 1)), "position long, size long").coalesce(1).cache()
    ends = [0, *(c - 1 for c in even_cuts(groups, 8)), len(sizes)]
    shards = [sum(sizes[a:b]) for a, b in zip(ends, ends[1:])]
    assert ends == sorted(ends) and len(shards) == 8 and sum(shards) == sum(sizes)
    others = sorted(shards)[:8 - len(hot)]
    assert max(shards) == max(sizes) and max(others) < 2 * min(others)


def test_fewer_groups_than_shards(spark):
    groups = spark.createDataFrame([(1, 5), (2, 90), (3, 7)], "position long, size long")
    ends = [0, *(c - 1 for c in even_cuts(groups, 8)), 3]
    assert ends == sorted(ends) and len(ends) == 9 and max(b - a for a, b in zip(ends, ends[1:])) == 1


def test_shards_keep_equal_texts_together(spark):
    rng = random.Random(0)
    rows = [(i, "".join(rng.choices("abé ", k=rng.randrange(300)))) for i in range(400)]
    rows += [(1000 + i, rows[i % 20][1]) for i in range(100)] + [(2000, None), (2001, ""), (None, "no id"), (5, "again"), (5, "again")]
    docs = spark.createDataFrame([(i, t, 1, "k") for i, t in rows], "doc_id long, text string, shard int, key string")
    got = shard_by_bytes(docs).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.size, r.text_crc32) for r in got) == sorted(
        (i is None, i or 0, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows)
    slots, of, size = defaultdict(list), defaultdict(set), defaultdict(int)
    for r in got:
        slots[r.shard].append(r.slot)
        of[r.text_crc32, r.size].add(r.shard)
        size[r.shard] += r.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) == set(range(8))
    assert all(len(s) == 1 for s in of.values())
    assert max(size.values()) < 1.2 * sum(size.values()) / 8
    assert shard_by_bytes(docs.where("doc_id < 0")).count() == 0


def test_pieces_cover_a_document_and_leave_little_empty():
    for tokens in [*range(1, 2100), 100_000]:
        pieces = cut(tokens, 1024, 8)
        assert sum(length for length, _ in pieces) == tokens
        assert all(0 <= 1024 // share - length <= 8 for length, share in pieces)


def test_ranks_give_the_ids_of_the_tokenizer_file():
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in ("Hello  world,\n\n it's 12345 o'clock", "été   à l'école ß", "<|endoftext|> x", "one<|endoftext|><|endoftext|>\n two <|endoftext|>", "<|endoftext", " ", "", "a" + " " * 1_000_000 + "b\n" * 3, "日本語 😀\t\tx  "):
        assert tokenizer(ranks_path())(text) == plain.encode(text, add_special_tokens=False).ids


def test_every_id_lies_in_one_piece(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices(["alpha", "beta", "ça", "12", "x.y"], k=rng.randrange(1500)))) for i in range(120)]
    rows += [(500, None), (501, ""), (None, "no id"), (502, "long " * 30_000)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, start int").repartition(3)
    got, encode = pack(docs, ranks_path()).collect(), tokenizer(ranks_path())
    ids, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        part = np.frombuffer(r.ids, "<u4").tolist()
        assert len(part) == r.length
        ids[r.doc_id].append((r.start, part, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, text in rows:
        want, found = [*encode(text or ""), 0], sorted(ids[doc_id])
        assert [x for _, part, _ in found for x in part] == want
        assert [s for s, _, _ in found] == np.cumsum([0, *(len(p) for _, p, _ in found)])[:-1].tolist()
        assert {n for *_, n in found} == {len(want)}
    used = 0
    for places in map(sorted, sequences.values()):
        assert [o for o, _ in places] == np.cumsum([0, *(n for _, n in places)])[:-1].tolist()
        used += sum(n for _, n in places)
        assert sum(n for _, n in places) <= 1024
    assert used > 0.97 * 1024 * len(sequences)
    assert pack(docs.where("doc_id < 0"), ranks_path()).count() == 0
