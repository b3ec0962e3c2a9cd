"""Quality rules for documents, with limits that follow each language and source.

Every document is measured: how long its words are, how many symbols it has,
and how much of it repeats. Two fixed rules drop very short and very
repetitive texts. The others have no fixed cutoff: the spread of each measure
is learned per language and source, and a document fails where it lies far
outside of what is usual there.

The spread comes from quantile sketches: counts of values in buckets whose
borders grow by a fixed ratio, so that a quantile is right to that ratio.
Sketches merge by adding counts. Groups with few documents lean on the merged
sketch of their language, and rare languages on that of all documents.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiplake.session import checkpoint_root

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
RATIO = 1.02
_GROUP = ["lang", "source"]

# Per measure: the smallest spread that counts. Where nearly all documents of a
# group agree, one more symbol or repeated line than usual is no fault.
LEAST_SPREAD = {"word_length": 0.4, "symbol_share": 0.05, "dup_line_share": 0.12, "repeat_share": 0.15}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, even where lambdas use it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE), "")


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of three words that the text has twice or
    more. Windows are sorted by hash, so equal ones become neighbours."""
    def hashes(w: Column) -> Column:
        return F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))),
                           lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))

    def repeats(s: Column) -> Column:
        same = lambda x, other: F.coalesce(x["hash"] == F.get(s, other)["hash"], F.lit(False))
        return F.transform(F.filter(s, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["at"])

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda x, i: F.least(F.coalesce(F.get(at, i + 1) - x, F.lit(3)), F.lit(3)))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x)

    def count(found: Column) -> Column:
        placed = F.transform(found, lambda x, i: F.struct(x.alias("hash"), i.alias("at")))
        none = F.size(F.array_distinct(found)) == F.size(found)
        return F.when(none, F.lit(0).cast("long")).otherwise(_let(F.sort_array(_let(F.sort_array(placed), repeats)), covered))

    return _let(_let(words, hashes), count)


def measure(docs: DataFrame) -> DataFrame:
    """Per row of ``docs (doc_id, text, lang, source)`` its counts as longs:
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines`` (with a word),
    ``n_dup_lines`` (equal to an earlier one) and ``n_repeat_words``."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(" \t\n\x0b\x0c\r")) != "")
    counts = _let(words_of(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).alias("n_repeat_words")))
    line_counts = _let(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    return (docs.select("doc_id", "lang", "source", counts.alias("_words"), line_counts.alias("_lines"),
                        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"))
            .select("doc_id", "lang", "source", "_words.*", "_lines.*", "n_symbols"))


def _shares(counts: DataFrame) -> DataFrame:
    """``counts`` and the measures that adapt; null for a text without words."""
    per = lambda part, whole: F.try_divide(F.col(part).cast("double"), F.col(whole))
    return counts.withColumns({
        "word_length": per("word_chars", "n_words"), "symbol_share": per("n_symbols", "n_words"),
        "dup_line_share": per("n_dup_lines", "n_lines"), "repeat_share": per("n_repeat_words", "n_words")})


def sketch(shares: DataFrame) -> DataFrame:
    """Mergeable sketches: documents per language, source, measure and bucket.
    Bucket ``b`` holds values up to ``RATIO ** b``; values under 0.0001 have one of their own."""
    bucket = lambda x: F.when(x >= 1e-4, F.ceil(F.log(x) / F.log(F.lit(RATIO))).cast("int"))
    each = F.explode(F.array(*(F.struct(F.lit(m).alias("measure"), bucket(F.col(m)).alias("bucket")) for m in LEAST_SPREAD)))
    return (shares.select(*_GROUP, each.alias("_x")).groupBy(*_GROUP, "_x.measure", "_x.bucket")
            .agg(F.count(F.lit(1)).alias("docs")))


def usual_range(sketches: DataFrame, keys: list[str], reach: float) -> DataFrame:
    """Merge sketches to groups of ``keys``. Per group: its ``docs`` and a map
    ``limits`` from each measure to the lowest and highest value that is not
    ``reach`` spreads away from the middle half of its documents."""
    merged = sketches.groupBy(*keys, "measure", "bucket").agg(F.sum("docs").alias("docs"))
    group = Window.partitionBy(*keys, "measure")
    value = F.coalesce(F.pow(F.lit(RATIO), F.col("bucket")) * 2 / (RATIO + 1), F.lit(0.0))
    part = F.sum("docs").over(group.orderBy(F.asc_nulls_first("bucket"))) / F.sum("docs").over(group)
    quantile = lambda q: F.min(F.when(F.col("part") >= q, F.col("value")))
    least = F.create_map(*(F.lit(x) for pair in LEAST_SPREAD.items() for x in pair))
    spread = F.greatest(F.col("q3") - F.col("q1"), least[F.col("measure")]) * reach
    limits = F.struct((F.col("q1") - spread).alias("low"), (F.col("q3") + spread).alias("high"))
    return (merged.select(*keys, "measure", "docs", value.alias("value"), part.alias("part"))
            .groupBy(*keys, "measure").agg(F.sum("docs").alias("docs"), quantile(0.25).alias("q1"), quantile(0.75).alias("q3"))
            .groupBy(*keys).agg(F.max("docs").alias("docs"), F.map_from_entries(F.collect_list(F.struct("measure", limits))).alias("limits")))


def group_limits(sketches: DataFrame, least_docs: int, reach: float) -> DataFrame:
    """Limits per language and source. A group of fewer than ``least_docs``
    documents takes those of its language, and a rare language those of all."""
    own, by_lang, overall = (usual_range(sketches, keys, reach) for keys in (_GROUP, ["lang"], []))
    pick = lambda table, name: table.withColumnRenamed("docs", f"docs_{name}").withColumnRenamed("limits", f"limits_{name}")
    enough = lambda name: F.when(F.col(f"docs_{name}") >= least_docs, F.col(f"limits_{name}"))
    return (pick(own, "own").join(pick(by_lang, "lang"), "lang").join(F.broadcast(pick(overall, "all")))  # one row
            .select(*_GROUP, F.coalesce(enough("own"), enough("lang"), "limits_all").alias("limits")))


def judge(docs: DataFrame, least_docs: int = 200, reach: float = 3.0) -> DataFrame:
    """The counts of ``measure`` for every row of ``docs``, with ``base_failed``
    (under 50 words, or over half of the words in repeated windows) and ``kept``.

    Limits are learned from all documents that pass the fixed rules. A null text
    has no words and fails; a null language or source counts as an empty one.
    Equal ids are judged each on their own."""
    checkpoint_root(docs.sparkSession)
    named = docs.withColumns({c: F.coalesce(c, F.lit("")) for c in _GROUP})
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    shares = _shares(measure(named)).withColumn("base_failed", failed).checkpoint()
    limits = group_limits(sketch(shares.where("not base_failed")), least_docs, reach)
    usual = reduce(and_, (F.col(m).between(F.col("limits")[m]["low"], F.col("limits")[m]["high"]) for m in LEAST_SPREAD))
    return (shares.join(limits, _GROUP, "left")
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(usual, F.lit(False))).drop("limits"))
