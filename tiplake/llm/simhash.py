"""Near-duplicate texts by SimHash fingerprints and pigeonring filtering.

A fingerprint has 64 bits, cut into ``max_bits + 1`` segments set in a ring.
Two fingerprints that differ in at most ``max_bits`` bits have a segment from
which every chain of consecutive segments keeps within its share of the
budget: the first segment is equal, the first two differ in at most
``2 * max_bits / segments`` bits, and so on. So fingerprints only meet in
buckets of equal segments, and chains are tested there before the full
distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tiplake.llm.components import connected_components
from tiplake.session import checkpoint_root

HASH_SEED = 42
_CHUNK = 1 << 15
_CELLS = 1 << 22


def simhash(text: str | None, shingle_words: int) -> int:
    """Signed 64-bit fingerprint of a whole text: a bit is set when it is set
    in over half of the shingles' hashes. A text without words gives 0."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z and ASCII space count
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - width + 1].tolist(), ends[width - 1:].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(starts), _CHUNK):
        part = [digest(line[s:e], HASH_SEED) for s, e in zip(starts[at:at + _CHUNK], ends[at:at + _CHUNK])]
        bits = np.unpackbits(np.array(part, np.uint64).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view(np.int64)[0])


def fingerprint(text: str, shingle_words: int = 4):
    """Column expression of the fingerprint of text column ``text``."""
    @pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")
    return of(F.col(text))


class Ring:
    """Segments of a fingerprint and the budgets of chains of segments."""

    def __init__(self, max_bits: int):
        self.segments = max(2, max_bits + 1)
        cuts = [round(64 * i / self.segments) for i in range(self.segments + 1)]
        self.shifts, self.widths = cuts[:-1], [b - a for a, b in zip(cuts, cuts[1:])]
        masks = [((1 << w) - 1) << s for s, w in zip(self.shifts, self.widths)]
        #: For each first segment: the mask and the budget of every longer chain.
        self.chains = [[(np.uint64(sum(masks[(i + k) % self.segments] for k in range(n))), n * max_bits // self.segments)
                        for n in range(2, self.segments + 1)] for i in range(self.segments)]

    def near(self, first: int, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``a`` and ``b``, equal in segment ``first``, whose
        chains from there all keep their budgets; the last is the whole ring."""
        (mask, most), *longer = self.chains[first]
        i, j = np.nonzero(np.bitwise_count((a[:, None] ^ b[None, :]) & mask) <= most)
        for mask, most in longer:
            kept = np.bitwise_count((a[i] ^ b[j]) & mask) <= most
            i, j = i[kept], j[kept]
        return i, j

    def spanning_links(self, first: int, prints: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Links that connect all near fingerprints of a bucket: a spanning
        forest, so that a crowd of copies gives no more links than members."""
        step, linked = max(1, _CELLS // len(prints)), np.zeros(len(prints), bool)
        for at in range(0, len(prints), step):
            i, j = self.near(first, prints[at:at + step], prints)
            linked[j[i + at != j]] = True
        rest, links = prints[linked], []
        while len(rest) > 1:
            front, rest = rest[:1], rest[1:]
            while len(front) and len(rest):
                step = max(1, _CELLS // len(rest))
                now, front = front[:step], front[step:]
                i, j = self.near(first, now, rest)
                j, at = np.unique(j, return_index=True)
                links.append((now[i[at]], rest[j]))
                front, rest = np.concatenate([front, rest[j]]), np.delete(rest, j)
        return links


def _bucket_links(ring: Ring):
    """Rows come sorted by bucket and block; a group may go over batches."""
    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            frame = batch if held is None else pd.concat([held, batch])
            edges = np.flatnonzero((frame[["bucket", "block"]].diff() != 0).any(axis=1).to_numpy())
            held = frame.iloc[edges[-1]:]
            yield from done(frame, edges)
        if held is not None:
            yield from done(held, np.array([0, len(held)]))

    def done(frame: pd.DataFrame, edges: np.ndarray) -> Iterator[pd.DataFrame]:
        prints, buckets, links = frame["print"].to_numpy().view(np.uint64), frame["bucket"].to_numpy(), []
        for a, b in zip(edges[:-1], edges[1:]):
            if b - a > 1:
                links += ring.spanning_links(int(buckets[a]) >> 32, prints[a:b])
        if links:
            yield pd.DataFrame({"a": np.concatenate([x for x, _ in links]).view(np.int64),
                                "b": np.concatenate([y for _, y in links]).view(np.int64)})
    return link


def near_links(prints: DataFrame, max_bits: int = 4, block_rows: int = 8192) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints in column
    ``print`` with at most ``max_bits`` differing bits, directly or by others.

    A bucket of over ``block_rows`` fingerprints is dealt into blocks, and
    each pair of blocks goes to a task of its own. The table of such buckets
    has at most one row for each value of a segment."""
    ring = Ring(max_bits)
    value = [F.lit(i << 32) + F.shiftrightunsigned("print", s).bitwiseAND((1 << w) - 1)
             for i, (s, w) in enumerate(zip(ring.shifts, ring.widths))]
    keys = prints.select("print", F.explode(F.array(*value)).alias("bucket"))
    crowded = (keys.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("blocks"))
               .where("blocks > 1"))
    if max(ring.widths) <= 16:
        crowded = F.broadcast(crowded)
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.pmod(F.xxhash64("print"), blocks).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), blocks - 1), lambda o: F.least(o, own) * blocks + F.greatest(o, own))
    dealt = (keys.join(crowded, "bucket", "left").select("bucket", F.explode(pairs).alias("block"), "print")
             .repartition("bucket", "block").sortWithinPartitions("bucket", "block"))
    return dealt.mapInPandas(_bucket_links(ring), "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Per row of ``docs (doc_id, text)``: its fingerprint and the smallest
    ``doc_id`` that near-duplicate links reach from it, itself included.

    Null, empty and blank texts have fingerprint 0 and so form one group.
    Repeated rows are kept. A null ``doc_id`` never names a group that has
    other ids. An empty table gives an empty result."""
    checkpoint_root(docs.sparkSession)
    marked = docs.select("doc_id", fingerprint("text", shingle_words).alias("print")).checkpoint()
    prints = marked.groupBy("print").agg(F.min("doc_id").alias("first_id")).checkpoint()
    linked = connected_components(near_links(prints, max_bits))
    grouped = (prints.join(linked, prints["print"] == linked["node"], "left")
               .select("print", "first_id", F.coalesce("component", "print").alias("component")))
    named = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return (marked.join(grouped.select("print", "component").join(named, "component"), "print")
            .select("doc_id", "print", "component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` without the documents whose group has one with a smaller id.
    Rows without an id stay."""
    found = near_duplicates(docs, shingle_words, max_bits)
    return docs.join(found.where("doc_id > component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(
        *docs.columns)
