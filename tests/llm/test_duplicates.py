"""Near-duplicates against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tiplake.llm.components import connected_components
from tiplake.llm.simhash import Ring, drop_near_duplicates, near_duplicates, near_links, simhash


def components(nodes, links):
    """Smallest node that links reach, by repeated passes."""
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(low[a], low[b])
            if low[a] != least or low[b] != least:
                low[a] = low[b] = least
                changed = True
    return low


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return 0
    grams = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_is_the_majority_of_shingle_hashes():
    for text in ("a b c d e f", "Été ÉTÉ One two THREE", "one", "a b c", "", None, "x y " * 50):
        assert simhash(text, 4) % 2**64 == plain_fingerprint(text)


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    links += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(70)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    low = components({n for link in links for n in link}, links)
    assert got == {n: low[n] for a, b in links if a != b for n in (a, b)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("max_bits,block_rows", [(4, 8192), (4, 10), (0, 8192), (7, 50)])
def test_links_connect_what_all_pairs_connect(spark, max_bits, block_rows):
    rng = random.Random(max_bits)
    prints = [rng.getrandbits(64) for _ in range(60)]
    for _ in range(240):
        value = rng.choice(prints)
        for bit in rng.sample(range(64), rng.randrange(1, 7)):
            value ^= 1 << bit
        prints.append(value)
    prints = sorted({int(np.uint64(p).view(np.int64)) for p in prints})
    close = [(a, b) for i, a in enumerate(prints) for b in prints[:i] if ((a ^ b) % 2**64).bit_count() <= max_bits]
    frame = spark.createDataFrame([(p,) for p in prints], "print long")
    links = [tuple(r) for r in near_links(frame, max_bits, block_rows).collect()]
    assert all(((a ^ b) % 2**64).bit_count() <= max_bits for a, b in links)
    assert components(prints, links) == components(prints, close)


def test_a_crowd_of_copies_gives_few_links():
    rng = np.random.default_rng(1)
    crowd = np.unique(np.bitwise_xor.reduce(np.uint64(1) << rng.integers(20, 60, (3000, 2), np.uint64), axis=1))
    links = Ring(4).spanning_links(0, crowd)
    assert sum(len(a) for a, _ in links) == len(crowd) - 1


def test_documents_with_odd_rows(spark):
    base = "the quick brown fox jumps over the lazy dog and runs along the river bank until night falls " * 8
    rows = [(5, base), (3, base), (9, base + "again"), (1, "nothing like the others here at all, quite so"), (7, None), (8, ""),
            (6, " \n\t "), (None, base), (4, "one word more"), (4, "one word more")]
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], "doc_id long, text string, print int, component string")
    got = sorted(((r.doc_id, r.component_id) for r in near_duplicates(docs).collect()), key=str)
    prints = {i: plain_fingerprint(t) for i, t in rows}
    near = {(a, b) for a in prints for b in prints if a and b and (prints[a] ^ prints[b]).bit_count() <= 4}
    low = components([i for i in prints if i], near)
    assert got == sorted([(i, low[i] if i else low[3]) for i, _ in rows], key=str)
    assert low[7] == low[8] == low[6] == 6
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {None, 1, 4, 6, low[3]}
    assert near_duplicates(docs.where(F.lit(False))).count() == 0
