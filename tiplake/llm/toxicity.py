"""Toxicity of texts by class-conditional Kneser-Ney models.

Two models, one of toxic and one of ordinary texts, give each word a
probability from the number of different words it follows in its class,
discounted as Kneser and Ney do. What the discount frees goes to the word's
stem, its first letters, and from there to stem counts of all documents, which
both classes share. So an unseen form of an insult is still telling, and a
rare expression is as likely in one class as in the other. A text's
log-likelihoods under both models are compared per word, over the whole text
and over its most toxic short passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tiplake.llm.words import StemmedCodes

WORD_BUCKETS = 1 << 20
STEM_BUCKETS = 1 << 16
#: Lengths in words of the passages whose likelihoods are compared, besides the whole text.
PASSAGES = (1, 8)


def stem_bucket(codes: np.ndarray) -> np.ndarray:
    return (codes >> np.uint64(32)).astype(np.int64) % STEM_BUCKETS


@dataclass(frozen=True)
class ToxicityModel:
    words: np.ndarray  #: for both classes, ordinary first: probability of each word bucket after the discount
    stems: np.ndarray  #: what a stem bucket adds to each of its words
    weights: np.ndarray | None  #: logistic weights of the features, the constant last; None scores everything 0

    def features(self, codes: np.ndarray) -> list[float]:
        """Length-normalised log-likelihood ratios of the text and its passages."""
        if not len(codes):
            return [0.0] * (len(PASSAGES) + 1)
        ordinary, toxic = self.words[:, codes % WORD_BUCKETS] + self.stems[:, stem_bucket(codes)]
        sums = np.concatenate([[0.0], np.cumsum(np.log(toxic / ordinary))])
        best = [(sums[n:] - sums[:-n]).max() / n for n in (min(n, len(codes)) for n in PASSAGES)]
        return [sums[-1] / len(codes), *best]

    def score(self, features: list[float]) -> float:
        if self.weights is None:
            return 0.0
        return float(1 / (1 + np.exp(-np.clip(np.dot([*features, 1.0], self.weights), -30, 30))))


def labelled_sample(labels: DataFrame, rows_per_class: int) -> DataFrame:
    """``(doc_id, toxic, tunes)`` for up to ``rows_per_class`` ids of each
    class, chosen by hash; ids with both labels count as toxic. A fifth of
    them tunes the weights instead of being counted."""
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    one, other = (known.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class) for k in (0, 1))
    return one.union(other).withColumn("tunes", F.pmod(F.xxhash64("doc_id", F.lit("tunes")), F.lit(5)) == 0)


def _word_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    words = StemmedCodes()
    for batch in batches:
        for toxic, text in zip(batch["toxic"], batch["text"]):
            codes = words.of(text)
            before = np.concatenate([[np.uint64(0)], codes[:-1]]) if len(codes) else codes
            pair = np.unique(np.stack([before, codes]), axis=1)
            yield pd.DataFrame({"toxic": np.int32(toxic), "before": pair[0].view(np.int64), "word": pair[1].view(np.int64)})


def _shared_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    words, total = StemmedCodes(), np.zeros(STEM_BUCKETS, np.int64)
    for batch in batches:
        for text in batch["text"]:
            total += np.bincount(stem_bucket(words.of(text)), minlength=STEM_BUCKETS)
    found = np.flatnonzero(total)
    yield pd.DataFrame({"bucket": found, "n": total[found]})


def _discounted(counts: np.ndarray, discount: float) -> tuple[np.ndarray, float]:
    """Probabilities per class after the discount, and the mean share it frees."""
    left = np.maximum(counts - discount, 0) / counts.sum(axis=1, keepdims=True)
    return left, 1 - left.sum() / len(counts)


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2, steps: int = 50) -> np.ndarray:
    """Weights by Newton's method; rows of both classes weigh the same in sum."""
    x, w = np.hstack([x, np.ones((len(x), 1))]), np.zeros(x.shape[1] + 1)
    share = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum())) * len(y)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (share * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (share * (y - p)) - ridge * w)
        w = w + step
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit(docs: DataFrame, labels: DataFrame, rows_per_class: int = 5_000, discount: float = 2) -> ToxicityModel:
    """Learn from the texts of ``docs (doc_id, text)`` that ``labels (doc_id,
    toxic)`` marks 0 or 1.

    The class models are fitted on at most ``rows_per_class`` texts of each
    class; the shared counts cover all ``docs``. Without texts of both classes
    every score is 0. The model's size is fixed."""
    chosen = labelled_sample(labels, rows_per_class)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most twice rows_per_class ids
    seen = (sample.where("not tunes").select("toxic", "text").mapInPandas(_word_pairs, "toxic int, before long, word long")
            .distinct().groupBy("toxic", "word").agg(F.count(F.lit(1)).alias("n")).toPandas())
    if seen["toxic"].nunique() < 2:
        return ToxicityModel(np.ones((2, WORD_BUCKETS)), np.ones((2, STEM_BUCKETS)), None)
    codes, row = seen["word"].to_numpy().view(np.uint64), seen["toxic"].to_numpy()
    words, stems, kinds = np.zeros((2, WORD_BUCKETS)), np.zeros((2, STEM_BUCKETS)), np.zeros(STEM_BUCKETS)
    np.add.at(words, (row, (codes % WORD_BUCKETS).astype(np.int64)), seen["n"])
    np.add.at(stems, (row, stem_bucket(codes)), seen["n"])
    np.add.at(kinds, stem_bucket(np.unique(codes)), 1)

    counted = (docs.select("text").mapInPandas(_shared_counts, "bucket long, n long")
               .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    shared = np.ones(STEM_BUCKETS)
    shared[counted["bucket"]] += counted["n"]
    (words, free), (stems, free_stems) = _discounted(words, discount), _discounted(stems, discount)
    stems = free * (stems + free_stems * shared / shared.sum()) / np.maximum(kinds, 1)
    model = ToxicityModel(words, stems, None)

    names = [f"f{i}" for i in range(len(PASSAGES) + 1)]

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = StemmedCodes()
        for batch in batches:
            rows = [model.features(words.of(text)) for text in batch["text"]]
            yield pd.DataFrame(rows, columns=names).assign(toxic=batch["toxic"].to_numpy())

    tuning = (sample.where("tunes").select("toxic", "text")
              .mapInPandas(features, ", ".join(f"{n} double" for n in names) + ", toxic int").orderBy(*names, "toxic").toPandas())
    return ToxicityModel(words, stems, _logistic(tuning[names].to_numpy(), tuning["toxic"].to_numpy()))


def toxicity(model: ToxicityModel, docs: DataFrame, text: str = "text"):
    """Column of scores from 0 to 1 for text column ``text`` of ``docs``; null
    and empty texts get the score of a text without evidence."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @pandas_udf("double")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = StemmedCodes()
        for batch in batches:
            yield pd.Series([shared.value.score(shared.value.features(words.of(t))) for t in batch], dtype="float64")
    return of(F.col(text))
