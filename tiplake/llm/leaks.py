"""Copies of benchmark items in training texts.

Pairs of neighbouring words lead from a text to the items it may copy. In the
text another word may stand between them. Whatever edits the alignment allows,
a copy still has a known number of its item's pairs, so looking only for the
rarest ones, by their frequency in the corpus, misses none. Where enough pairs
of an item lie close together, Smith-Waterman alignment of the words scores the copy.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiplake.llm.words import word_codes

LEAK_SCHEMA = "doc_id long, item_id long, similarity double, first_word long, words long"
_ARROW = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("similarity", pa.float64()),
                    ("first_word", pa.int64()), ("words", pa.int64())])
_SIEVE = (1 << 22) - 1


def pair_codes(words: np.ndarray, apart: int = 1) -> np.ndarray:
    """A code for each pair of words that stand ``apart`` places from each other."""
    codes = (words[:-apart] * np.uint64(0x9E3779B97F4A7C15) ^ words[apart:]) * np.uint64(0xC2B2AE3D27D4EB4F)
    return codes ^ codes >> np.uint64(29)


def near_pairs(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all neighbouring pairs and of those with a word between them,
    and the place of each."""
    next_to, over = pair_codes(words), pair_codes(words, 2)
    return np.concatenate([next_to, over]), np.concatenate([np.arange(len(next_to)), np.arange(len(over))])


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int, int]:
    """Smith-Waterman alignment of two word sequences: the similarity and the
    part of the passage, from and to. A match earns 2; a replaced or surplus
    word costs 1, so an item word that is replaced or missing loses 3. The
    similarity is the share of item words that the loss leaves."""
    width = np.arange(len(passage) + 1)
    row, start = np.zeros(len(passage) + 1, np.int64), width.copy()
    best = (0, 0, 0)
    for word in item:
        step = np.where(passage == word, 2, -1)
        diagonal, above = row[:-1] + step, row[1:] - 1
        score = np.concatenate([[0], np.maximum(np.maximum(diagonal, above), 0)])
        begin = np.concatenate([[0], np.where(diagonal >= above, start[:-1], start[1:])])
        begin = np.where(score > 0, begin, width)
        lifted = score + width  # a surplus word costs 1, so the best cell to the left wins by score plus position
        source = np.maximum.accumulate(np.where(lifted == np.maximum.accumulate(lifted), width, 0))
        row, start = lifted[source] - width, begin[source]
        row, start = np.maximum(row, 0), np.where(row > 0, start, width)
        if row.max() > best[0]:
            best = int(row.max()), int(start[row.argmax()]), int(row.argmax())
    return max(0.0, 1 - (2 * len(item) - best[0]) / (3 * len(item))), best[1], best[2]


@dataclass(frozen=True)
class Items:
    """A block of items and the pairs that lead to them."""
    ids: list
    words: list[np.ndarray]
    pairs: np.ndarray  #: sorted codes of all pairs
    item: np.ndarray  #: the item of each
    at: np.ndarray  #: its position there
    similarity: float

    def sieve(self) -> np.ndarray:
        sieve = np.zeros(_SIEVE + 1, bool)
        sieve[(self.pairs & np.uint64(_SIEVE)).astype(np.int64)] = True
        return sieve

    def edits(self, item: int) -> tuple[int, int]:
        """The most words of an item that a copy may lack, and the most that it
        may have besides: the first cost 3 each, the others 1."""
        loss = 3 * (1 - self.similarity) * len(self.words[item]) + 1e-9
        return int(loss / 3), int(loss)

    def needed(self, item: int) -> int:
        """Pairs of an item that any copy still has. A lacking word breaks two
        pairs; two surplus words break one."""
        lacking, surplus = self.edits(item)
        return max(1, len(self.words[item]) - 1 - 2 * lacking - (surplus - 3 * lacking) // 2)

    def rarest(self, frequency: pd.DataFrame) -> "Items":
        """The pairs of which any copy has at least one, given the corpus
        frequency ``(pair, n)`` of all pairs found there."""
        known = frequency.sort_values("pair")
        pairs, times, own = known["pair"].to_numpy(np.int64), known["n"].to_numpy(np.int64), self.pairs.view(np.int64)
        at = np.searchsorted(pairs, own)
        seen = np.where(np.append(pairs, 0)[at] == own, np.append(times, 0)[at], 0)
        order = np.lexsort((self.at, seen, self.item))
        rank = np.arange(len(order)) - np.searchsorted(self.item[order], self.item[order])
        most = np.array([len(w) - self.needed(i) for i, w in enumerate(self.words)])
        kept = np.zeros(len(order), bool)
        kept[order] = rank < most[self.item[order]]
        return Items(self.ids, self.words, self.pairs[kept], self.item[kept], self.at[kept], self.similarity)


def _block(rows: list, least_words: int, similarity: float) -> Items:
    known = [(r["item_id"], w) for r in rows if len(w := word_codes(r["text"])) >= max(2, least_words)]
    pairs = [pair_codes(w) for _, w in known]
    flat = np.concatenate(pairs) if pairs else np.zeros(0, np.uint64)
    item = np.repeat(np.arange(len(pairs)), [len(p) for p in pairs])
    at = np.concatenate([np.arange(len(p)) for p in pairs]) if pairs else np.zeros(0, np.int64)
    order = np.argsort(flat, kind="stable")
    return Items([i for i, _ in known], [w for _, w in known], flat[order], item[order], at[order], similarity)


def _count_pairs(shared):
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        items = shared.value
        sieve, distinct = items.sieve(), np.unique(items.pairs)
        total = np.zeros(len(distinct), np.int64)
        for batch in batches:
            for text in batch["text"]:
                pairs, _ = near_pairs(word_codes(text))
                pairs = pairs[sieve[(pairs & np.uint64(_SIEVE)).astype(np.int64)]]
                at = np.minimum(np.searchsorted(distinct, pairs), len(distinct) - 1)
                np.add.at(total, at[distinct[at] == pairs], 1)
        found = np.flatnonzero(total)
        yield pd.DataFrame({"pair": distinct[found].view(np.int64), "n": total[found]})
    return count


def _copies(words: np.ndarray, seeds: Items, sieve: np.ndarray) -> Iterator[tuple]:
    """``(item, similarity, first word, words)`` of the best copy of each item."""
    pairs, spots = near_pairs(words)
    hits = np.flatnonzero(sieve[(pairs & np.uint64(_SIEVE)).astype(np.int64)])
    low, high = (np.searchsorted(seeds.pairs, pairs[hits], side) for side in ("left", "right"))
    begins = defaultdict(set)
    for spot, a, b in zip(spots[hits[low < high]], low[low < high], high[low < high]):
        for k in range(a, b):
            begins[int(seeds.item[k])].add(int(spot - seeds.at[k]))
    for item, places in begins.items():
        target, best, until = seeds.words[item], (0.0, 0, 0), None
        lacking, surplus = seeds.edits(item)
        own = pair_codes(target)
        for place in sorted(places):
            if until is not None and place <= until:
                continue  # lies in the passage just aligned
            until = place + lacking + surplus
            first, last = max(0, place - surplus), min(len(words), until + lacking + len(target) + surplus)
            if np.isin(own, near_pairs(words[first:last])[0]).sum() < seeds.needed(item):
                continue
            score, a, b = align(target, words[first:last])
            best = max(best, (score, -(first + a), b - a))
        if best[0] >= seeds.similarity:
            yield item, best[0], -best[1], best[2]


def _find(shared):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = shared.value
        sieve = seeds.sieve()
        for batch in batches:
            rows = [(doc_id, seeds.ids[item], *found) for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1))
                    for item, *found in _copies(word_codes(text.as_py()), seeds, sieve)]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(_ARROW)], schema=_ARROW)
    return find


def leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, least_words: int = 8,
          block_words: int = 1_000_000) -> DataFrame:
    """One row per document of ``docs (doc_id, text)`` and item of ``benchmark
    (item_id, text)`` that it copies with at least ``similarity``, with the
    place of the best copy.

    Words are compared without case and punctuation. Items go to the tasks in
    blocks of about ``block_words`` words, so any number of them can be
    checked; each block reads the documents twice. Items with fewer than
    ``least_words`` words, null ones included, match nothing; null documents
    have no words. Items that repeat an id or a text are each reported once
    per row of theirs; so are repeated documents."""
    spark, found = docs.sparkSession, None
    words = benchmark.agg(F.sum(F.size(F.split(F.coalesce("text", F.lit("")), r"\s+")))).first()[0] or 0
    blocks = max(1, ceil(words / block_words))
    for block in range(blocks):
        rows = benchmark.select("item_id", "text").where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        items = _block(rows.orderBy("item_id", "text").collect(), least_words, similarity)
        if not items.ids:
            continue
        counts = (docs.select("text").mapInPandas(_count_pairs(spark.sparkContext.broadcast(items)), "pair long, n long")
                  .groupBy("pair").agg(F.sum("n").alias("n")).toPandas())
        seeds = items.rarest(counts)
        part = docs.select("doc_id", "text").mapInArrow(_find(spark.sparkContext.broadcast(seeds)), LEAK_SCHEMA)
        found = part if found is None else found.union(part)
    return spark.createDataFrame([], LEAK_SCHEMA) if found is None else found


def drop_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without the documents that copy an item. Rows without an id stay."""
    copied = leaks(docs, benchmark, **options).select("doc_id").distinct()
    return docs.join(copied, "doc_id", "left_anti").select(*docs.columns)
