"""Language of texts by the nearest centroid.

A text is the normalised TF-IDF vector of its letter trigrams, hashed into a
fixed number of buckets. Each language has several centroids, found by
clustering, so that it may have several kinds of text. The language of the
centroid with the largest cosine wins. A text is rejected if it lies farther
from it than held-out texts that belong there and have as many different
trigrams, so short and repetitive texts may lie farther away.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

UNKNOWN = "und"
_BITS = 13
BUCKETS = 1 << _BITS
_NOT_LETTERS = regex.compile(r"[^\p{L}\p{M}]+")  # marks belong to the letter before them
_LETTER = regex.compile(r"\p{L}")
_CHUNK = 1 << 20
_ROWS = 256
#: Different trigrams from which on a centroid's reach holds, up to the next number.
KINDS = 4 << np.arange(11)


def trigram_counts(text: str | None, most: int | None = None) -> np.ndarray | None:
    """Bucket counts of all letter trigrams, with word ends, or of those in the
    first ``most`` letters and spaces; None without letters."""
    line = _NOT_LETTERS.sub(" ", (text or "").lower()).strip()[:most]
    if not _LETTER.search(line):
        return None
    codes, counts = np.frombuffer(f" {line} ".encode("utf-32-le"), "<u4"), np.zeros(BUCKETS, np.int64)
    for at in range(0, len(codes) - 2, _CHUNK):
        a = codes[at:at + _CHUNK + 2]
        mixed = ((a[:-2] * np.uint32(0x9E3779B1) + a[1:-1]) * np.uint32(0x85EBCA77) + a[2:]) * np.uint32(0xC2B2AE3D)
        counts += np.bincount(mixed >> np.uint32(32 - _BITS), minlength=BUCKETS)
    return counts


def vectors(texts: list, idf: np.ndarray, most: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors of ``texts``, or of their beginnings, and the different
    trigrams of each; zeros for texts without letters."""
    out, kinds = np.zeros((len(texts), BUCKETS), np.float32), np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        if (counts := trigram_counts(text, most)) is not None:
            out[i], kinds[i] = np.log1p(counts) * idf, np.count_nonzero(counts)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-12), kinds


@dataclass(frozen=True)
class LanguageModel:
    idf: np.ndarray
    langs: list[str]  #: language of each centroid
    centroids: np.ndarray
    reach: np.ndarray  #: smallest cosine that a centroid accepts from texts of each of KINDS

    def predict(self, texts: list) -> pd.DataFrame:
        points, kinds = vectors(texts, self.idf)
        if not self.langs:
            return pd.DataFrame({"lang": UNKNOWN, "score": 0.0, "rejected": True}, index=range(len(texts)))
        cosines = points @ self.centroids.T
        best = cosines.argmax(axis=1)
        score = np.clip(cosines[np.arange(len(texts)), best], 0, 1).astype(float)
        has, band = kinds > 0, np.searchsorted(KINDS, kinds, "right") - 1
        far = (band >= 0) & (score < self.reach[best, band])
        return pd.DataFrame({"lang": np.where(has, np.array(self.langs, object)[best], UNKNOWN),
                             "score": np.where(has, score, 0.0), "rejected": ~has | far})


def cluster(points: np.ndarray, clusters: int, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Centroids by cosine, begun at points far from each other, and the one
    that each point belongs to."""
    centres = points.mean(axis=0, keepdims=True)
    while len(centres) < min(clusters, len(points)):
        centres = np.vstack([centres, points[(points @ centres.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        own = (points @ centres.T).argmax(axis=1)
        centres = np.stack([points[own == k].mean(axis=0) for k in np.unique(own)])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
    return centres, (points @ centres.T).argmax(axis=1)


def reaches(texts: list, idf: np.ndarray, points: np.ndarray, own: np.ndarray, centroids: int, least_texts: int = 20) -> np.ndarray:
    """Smallest cosine that each centroid accepts, for each of KINDS.

    Texts and their beginnings are compared with the centroid of the other
    texts in their cluster. The limit is half the cosine that all but the lowest
    twentieth reach, so that single odd texts do not move it, or less where the
    cosines vary much. Clusters of few texts take the limit of all clusters; where
    these are few too, the limit for fewer trigrams holds."""
    sums = np.stack([points[own == k].sum(axis=0) for k in range(centroids)])
    others = sums[own] - points
    size = np.linalg.norm(others, axis=1)
    others, alone = others / np.maximum(size, 1e-12)[:, None], size < 1e-3
    letters = np.array([trigram_counts(t).sum() for t in texts])
    cosines, bands, clusters = [], [], []
    for most in [None, *(4 << np.arange(int(letters.max()).bit_length()))]:
        use = np.flatnonzero(~alone & (letters > (most or 0)))
        starts, kinds = vectors([texts[i] for i in use], idf, most)
        cosines.append((starts * others[use]).sum(axis=1))
        bands.append(np.searchsorted(KINDS, kinds, "right") - 1)
        clusters.append(own[use])
    cosines, bands, clusters = map(np.concatenate, (cosines, bands, clusters))

    out = np.zeros((centroids, len(KINDS)))
    for band in range(len(KINDS)):
        for k in range(centroids):
            there = bands == band
            mine = there & (clusters == k)
            chosen = cosines[mine if mine.sum() >= least_texts else there]
            if len(chosen) >= least_texts:
                low, middle = np.quantile(chosen, [0.05, 0.5])
                out[k, band] = max(0.0, min(low / 2, 2 * low - middle))
            elif band:
                out[k, band] = out[k, band - 1]
    return out


def _document_frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    found, rows = np.zeros(BUCKETS, np.int64), 0
    for batch in batches:
        for text in batch["text"]:
            if (counts := trigram_counts(text)) is not None:
                found, rows = found + (counts > 0), rows + 1
    yield pd.DataFrame({"bucket": np.arange(-1, BUCKETS), "n": np.concatenate([[rows], found])})


def fit(known: DataFrame, texts_per_lang: int = 400, clusters: int = 4) -> LanguageModel:
    """Learn from ``known (doc_id, text, lang)``; rows without a language are
    left out. Document frequencies cover all other rows; the centroids are
    clustered from at most ``texts_per_lang`` texts of each language, chosen
    by a hash of the id. Without rows every text is rejected."""
    known = known.select("doc_id", "text", "lang").where("lang is not null")
    frequency = (known.select("text").mapInPandas(_document_frequencies, "bucket long, n long")
                 .groupBy("bucket").agg(F.sum("n").alias("n")).orderBy("bucket").toPandas()["n"].to_numpy(float))
    if not len(frequency) or not frequency[0]:
        return LanguageModel(np.ones(BUCKETS), [], np.zeros((0, BUCKETS)), np.zeros((0, len(KINDS))))
    idf = np.log((1 + frequency[0]) / (1 + frequency[1:])) + 0.1

    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = known.select("lang", "doc_id").withColumn("place", place).where(F.col("place") <= texts_per_lang).select("doc_id").distinct()
    sample = known.join(F.broadcast(chosen), "doc_id")  # texts_per_lang ids for each language

    def centroids(group: pd.DataFrame) -> pd.DataFrame:
        texts = [t for t in group.sort_values(["doc_id", "text"])["text"] if trigram_counts(t) is not None]
        if not texts:
            return pd.DataFrame({"lang": [], "reach": [], "centroid": []})
        points, _ = vectors(texts, idf)
        centres, own = cluster(points, clusters)
        return pd.DataFrame({"lang": group["lang"].iloc[0], "reach": list(reaches(texts, idf, points, own, len(centres))), "centroid": list(centres)})

    rows = sample.groupBy("lang").applyInPandas(centroids, "lang string, reach array<double>, centroid array<float>").toPandas()
    rows = rows.sort_values("lang", kind="stable")
    return LanguageModel(idf, rows["lang"].tolist(), np.stack(rows["centroid"]).astype(np.float32) if len(rows) else np.zeros((0, BUCKETS)),
                         np.stack(rows["reach"]) if len(rows) else np.zeros((0, len(KINDS))))


def language(model: LanguageModel, docs: DataFrame, text: str = "text"):
    """Column ``(lang, score, rejected)`` for text column ``text`` of ``docs``.
    ``score`` is the cosine to the nearest centroid. A null text, or one
    without letters, has language ``und``, score 0, and is rejected."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @pandas_udf("lang string, score double, rejected boolean")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch.tolist()
            parts = [shared.value.predict(texts[at:at + _ROWS]) for at in range(0, len(texts), _ROWS)]
            yield pd.concat(parts, ignore_index=True)
    return of(F.col(text))
