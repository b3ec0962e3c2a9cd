"""Contiguous shards of nearly equal bytes that keep equal texts together.

Equal texts form an atomic group. Groups are ordered by their first document,
and the order is cut into shards such that the largest shard is as small as it
can be. Whether a capacity is feasible is found greedily: fill a shard until
the next group would not fit, then open another. The smallest feasible
capacity is found by binary search. A group larger than an even part gets a
shard of its own, and the groups before and after it share the others evenly.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiplake.operators.windows import global_row_number
from tiplake.session import checkpoint_root


class Run(NamedTuple):
    """Consecutive groups by position, and their bytes."""
    first: int
    last: int
    size: int


def _fill(runs: list[Run], capacity: int, shards: int) -> tuple[list[int], list[int]]:
    """Bytes before each shard's end when shards are filled greedily: at least,
    as if groups of a run stuck together, and at most, as if they could be cut."""
    ends, least, most = list(accumulate(r.size for r in runs)), [0], [0]
    for _ in range(shards):
        at = bisect_right(ends, least[-1] + capacity)
        least.append(ends[at - 1] if at else 0)
        full = most[-1] + capacity
        at = bisect_right(ends, full)
        if at == len(runs):
            full = ends[-1]
        elif runs[at].first == runs[at].last:
            full = ends[at - 1] if at else 0
        most.append(full)
    return least, most


def _smallest(low: int, high: int, feasible) -> int:
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if feasible(middle) else (middle + 1, high)
    return low


def _runs(groups: DataFrame, spans: list[tuple[int, int]], pieces: int) -> list[Run]:
    """Cut each span of positions into at most ``pieces`` runs."""
    run = F.lit(None)
    for i, (first, last) in enumerate(spans):
        width = -(-(last - first + 1) // pieces)
        run = F.when(F.col("position").between(first, last), i * pieces + F.floor((F.col("position") - first) / width)).otherwise(run)
    rows = groups.groupBy(run.alias("run")).agg(F.min("position"), F.max("position"), F.sum("size")).where("run is not null")
    return [Run(*r[1:]) for r in sorted(rows.collect())]


def minimax_cuts(groups: DataFrame, shards: int, pieces: int = 2048) -> list[int]:
    """Positions at which the second and later shards begin, for groups
    ``(position, size)`` numbered gapless from 1.

    The driver holds the bytes of runs of groups, not of groups. As long as
    the runs leave the capacity open, those that a shard may end in are cut
    finer, down to single groups, so the result is exact."""
    count, total, largest = groups.agg(F.count(F.lit(1)), F.sum("size"), F.max("size")).first()
    if not count:
        return []
    floor, runs = max(largest, -(-total // shards)), _runs(groups, [(1, count)], pieces)
    while True:
        low = _smallest(floor, total, lambda c: _fill(runs, c, shards)[1][-1] == total)
        high = _smallest(low, total, lambda c: _fill(runs, c, shards)[0][-1] == total)
        ends = list(accumulate(r.size for r in runs))
        if low == high:
            return [runs[at].first if (at := bisect_right(ends, end)) < len(runs) else count + 1
                    for end in _fill(runs, high, shards)[0][1:-1]]
        spans = list(zip(_fill(runs, low, shards)[0][1:], _fill(runs, high, shards)[1][1:]))
        open_runs = {i for a, b in spans for i in range(bisect_right(ends, a), min(len(runs), bisect_right(ends, b) + 1))
                     if runs[i].first < runs[i].last}
        finer = _runs(groups, [runs[i][:2] for i in sorted(open_runs)], max(2, pieces // len(open_runs)))
        runs = sorted([r for i, r in enumerate(runs) if i not in open_runs] + finer)


def even_cuts(groups: DataFrame, shards: int) -> list[int]:
    """As ``minimax_cuts``, but oversized groups do not let the other shards
    fill up to their size while some stay empty. Each gets a shard of its own, and
    the stretches between them share the rest by their bytes."""
    count, left = groups.agg(F.count(F.lit(1)), F.sum("size")).first()
    own = []
    for group in groups.orderBy(F.desc("size"), "position").limit(shards).collect():
        if group.size * (shards - len(own)) <= left:
            break
        own.append(group.position)
        left -= group.size
    if not own:
        return minimax_cuts(groups, shards)
    bounds = [0, *sorted(own), count + 1]
    stretches = [(a + 1, b - 1) for a, b in zip(bounds, bounds[1:])]
    after = sum(((F.col("position") > at).cast("int") for at in own), F.lit(0))
    rest = groups.where(~F.col("position").isin(own)).withColumn("stretch", after).cache()
    sizes = dict(rest.groupBy("stretch").agg(F.sum("size")).collect())
    parts = dict.fromkeys(sizes, 1)
    for _ in range(shards - len(own) - len(parts)):
        open_ones = [i for i in parts if parts[i] <= stretches[i][1] - stretches[i][0]]
        if open_ones:
            parts[max(open_ones, key=lambda i: sizes[i] / parts[i])] += 1
    begins = []
    for i, (first, last) in enumerate(stretches):
        if i in parts:
            inside = rest.where(F.col("stretch") == i).select((F.col("position") - first + 1).alias("position"), "size")
            begins += [first, *(first - 1 + cut for cut in minimax_cuts(inside, parts[i]))]
        begins += [last + 1] if last < count else []
    cuts = begins[1:] + [count + 1] * (shards - len(begins))
    shard = sum(((F.col("position") >= cut).cast("int") for cut in cuts), F.lit(0))
    fullest, largest = groups.groupBy(shard).agg(F.sum("size").alias("all"), F.max("size").alias("one")).agg(F.max("all"), F.max("one")).first()
    rest.unpersist()
    # With more stretches than shards left, oversized groups have to take neighbours in.
    return cuts if len(cuts) < shards and fullest <= largest else minimax_cuts(groups, shards)


def shard_by_bytes(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Per row of ``docs (doc_id, text)``: ``size`` (UTF-8 bytes and one more),
    ``text_crc32``, its ``shard`` from 0 and its gapless ``slot`` there.

    A null text counts as an empty one. Equal texts share a shard, so a text
    that takes more than one shard's part of all bytes makes that shard larger.
    Rows without an id come last among their equals. With fewer groups than
    shards some shards stay empty."""
    checkpoint_root(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                        F.xxhash64(text).alias("key"), F.xxhash64(F.lit("second"), text).alias("key_2")).checkpoint()
    groups = sized.groupBy("key", "key_2").agg(F.min("doc_id").alias("first_id"), F.sum("size").alias("size"))
    groups = global_row_number(groups, [F.asc_nulls_last("first_id"), "key", "key_2"], "position")
    shard = sum(((F.col("position") >= cut).cast("int") for cut in even_cuts(groups, shards)), F.lit(0))
    placed = sized.join(groups.select("key", "key_2", shard.alias("shard")), ["key", "key_2"]).drop("key", "key_2")
    numbered = global_row_number(placed, ["shard", F.asc_nulls_last("doc_id"), "text_crc32"], "row")
    before = numbered.groupBy("shard").agg(F.min("row").alias("first_row"))  # a row for each shard
    return (numbered.join(F.broadcast(before), "shard")
            .select("doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first_row")).alias("slot")))
