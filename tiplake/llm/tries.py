"""A prefix trie of conversations: which openings they share, and how much
reading the shared turns save.

A node stands for the turns that lead to it, by a hash of them. Turns without
a branch or an end between them are compacted into one edge, and an edge is
found by its handle: the one of its depths that is divisible by the highest
power of two. A conversation is placed by fat binary search, which tries depths
in that order and so needs few lookups however long the shared opening is. Conversations are
inserted in batches: a batch is placed in the trie so far, and only the turns
that leave it make new edges.

Edges also end at every ``SPAN`` turns. So a long conversation is searched in
pieces side by side, and no row holds more than ``SPAN`` turns of it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiplake.llm.quality import words_of
from tiplake.operators.windows import global_row_number
from tiplake.session import checkpoint_root

SPAN = 16
_SLICE = 4096
_ROUNDS = SPAN.bit_length()


class Trie(NamedTuple):
    """``nodes``: ``(node, depth, parent_conv_id, conv_id, n_convs, n_children,
    n_leaves, saved_words)``; ``ends``: the ``node`` at which each ``conv_id`` ends."""
    nodes: DataFrame
    ends: DataFrame


def turns_in_order(conversations: DataFrame) -> DataFrame:
    """``(conv_id, depth, hash, hash_2, words)``: the turns of each conversation
    numbered from 1 by ``turn``, null first, with hashes of role and text.

    A null role or text counts as an empty one. Rows with the same turn number
    follow each other by role and then by hash, so repeated rows are turns of
    their own. Rows without a ``conv_id`` are left out."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = conversations.where("conv_id is not null").select(
        "conv_id", "turn", role.alias("role"), F.xxhash64(role, text).alias("hash"),
        F.xxhash64(F.lit("second"), role, text).alias("hash_2"), F.size(words_of(text)).cast("long").alias("words"))
    rows = global_row_number(rows, ["conv_id", F.asc_nulls_first("turn"), "role", "hash", "hash_2"], "row")
    first = rows.groupBy("conv_id").agg(F.min("row").alias("first"))
    return rows.join(first, "conv_id").select("conv_id", (F.col("row") - F.col("first") + 1).alias("depth"), "hash", "hash_2", "words")


def _openings(turns: DataFrame) -> DataFrame:
    """Per turn, the hash ``key`` of all turns up to it and the ``sum`` of their
    words. A hash of turns is the sum of one number per turn and depth, so long
    conversations are added up in slices."""
    half = lambda *first: F.pmod(F.xxhash64(*first, "depth", "hash", "hash_2"), F.lit(10 ** 14)).cast("decimal(14,0)")
    number = (half() * F.lit(10 ** 14).cast("decimal(15,0)") + half(F.lit("second"))).cast("decimal(38,0)")
    rows = turns.select("conv_id", "depth", "words", number.alias("number"), F.floor((F.col("depth") - 1) / _SLICE).alias("slice"))
    own = Window.partitionBy("conv_id", "slice").orderBy("depth")
    before = Window.partitionBy("conv_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (rows.groupBy("conv_id", "slice").agg(F.sum("number").alias("key"), F.sum("words").alias("sum"))
               .select("conv_id", "slice", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("key", "sum"))))
    return (rows.join(earlier, ["conv_id", "slice"])
            .select("conv_id", "depth", (F.sum("number").over(own) + F.col("key_before")).cast("decimal(38,0)").alias("key"),
                    (F.sum("words").over(own) + F.col("sum_before")).alias("sum")))


def _cut(top: Column, above: Column, path: Column, at: Column) -> Column:
    """Cut the path below depth ``top`` into edges ``(top, above, path)`` that
    end at the rising depths ``at``, the last of which is the path's end."""
    def edge(end: Column, i: Column) -> Column:
        start = F.coalesce(F.get(at, i - 1), top)
        return F.struct(start.alias("top"), F.coalesce(F.get(path, start - top - 1), above).alias("above"),
                        F.slice(path, start - top + 1, end - start).alias("path"))
    return F.transform(at, edge)


def _handle_depth(top: Column, end: Column) -> Column:
    """The depth in ``(top, end]`` that is divisible by the highest power of two."""
    power = F.pow(F.lit(2), F.length(F.bin(top.bitwiseXOR(end))) - 1).cast("int")
    return end - F.pmod(end, power)


def _end(edge: str = "") -> Column:
    return F.col(f"{edge}top") + F.size(f"{edge}path")


def _place(pieces: DataFrame, edges: DataFrame) -> DataFrame:
    """Find where each piece of a conversation leaves the trie: ``left`` is the
    depth up to which the trie has it. Where that is inside an edge, ``inside``
    is the edge's first hash."""
    key_at = lambda depth: F.get("path", depth - F.col("top") - 1)["key"]
    handles = edges.select(F.get("path", _handle_depth(F.col("top"), _end()) - F.col("top") - 1)["key"].alias("handle"),
                           F.col("top").alias("edge_top"), _end().alias("edge_end"), F.element_at("path", -1)["key"].alias("edge_key"))
    nothing = -F.abs(F.xxhash64("conv_id", "top") % 10 ** 9).cast("decimal(38,0)") - 1  # spreads rows that look nothing up
    found = pieces.withColumns({"low": F.col("top"), "high": _end()})
    for _ in range(_ROUNDS):
        asked = F.when(F.col("low") < F.col("high"), key_at(_handle_depth(F.col("low"), F.col("high"))))
        hit, whole = F.col("handle").isNotNull(), F.coalesce(key_at(F.col("edge_end")) == F.col("edge_key"), F.lit(False))
        low = F.when(hit & whole, F.col("edge_end")).when(hit, F.col("edge_top")).otherwise(F.col("low"))
        high = (F.when(F.col("low") >= F.col("high"), F.col("high")).when(hit & whole, F.col("high"))
                .when(hit, F.col("edge_top")).otherwise(_handle_depth(F.col("low"), F.col("high")) - 1))
        found = (found.withColumn("asked", F.coalesce(asked, nothing)).join(handles, F.col("asked") == F.col("handle"), "left")
                 .select(*pieces.columns, low.alias("low"), high.alias("high")))
    below = edges.select(F.get("path", F.lit(0))["key"].alias("inside"), F.col("path")["key"].alias("edge_keys"))
    common = F.size(F.array_intersect(F.col("path")["key"], "edge_keys"))
    left = F.col("low") + F.coalesce(common, F.lit(0))
    part = common < F.size("edge_keys")  # a whole edge would have been found by its handle
    return (found.withColumn("asked", F.coalesce(key_at(F.col("low") + 1), nothing)).join(below, F.col("asked") == F.col("inside"), "left")
            .select(*pieces.columns, left.alias("left"), F.when(part, F.col("inside")).alias("inside")))


def _insert(edges: DataFrame, placed: DataFrame) -> DataFrame:
    """The trie with a placed batch: edges cut where the batch leaves them, and
    new ones for the turns beyond."""
    cuts = placed.where("inside is not null").groupBy("inside").agg(F.collect_set("left").alias("at"))
    at = F.array_sort(F.array_union(F.coalesce("at", F.array().cast("array<int>")), F.array(_end())))
    old = (edges.join(cuts, F.get("path", F.lit(0))["key"] == F.col("inside"), "left")
           .select(F.inline(_cut(F.col("top"), F.col("above"), F.col("path"), at))))
    beyond = placed.select(
        "conv_id", F.col("top").alias("piece"), F.posexplode("path").alias("i", "turn"), "left", "path", "above").select(
        "conv_id", "piece", (F.col("piece") + F.col("i") + 1).alias("depth"), "turn", "left",
        F.coalesce(F.get("path", F.col("i") - 1), "above").alias("above"), F.get("path", F.col("i") + 1)["key"].alias("next"))
    # A turn ends an edge if a piece ends there or if different turns follow.
    nodes = (beyond.where("depth > left").groupBy("turn", "above", "piece", "depth")
             .agg(F.min("conv_id").alias("owner"), (F.max(F.col("next").isNull()) | (F.min("next") != F.max("next"))).alias("ends")))
    path = F.array_sort(F.collect_list(F.struct("depth", "turn", "above", "ends")))  # at most a piece
    new = nodes.groupBy("owner", "piece").agg(path.alias("x")).select(F.inline(_cut(
        F.get("x", F.lit(0))["depth"] - 1, F.get("x", F.lit(0))["above"], F.col("x")["turn"],
        F.filter("x", lambda n: n["ends"])["depth"])))
    return old.union(new)


def build_edges(openings: DataFrame, batches: int = 2) -> DataFrame:
    """Compacted edges ``(top, above, path)`` of the trie of all conversations in
    ``openings``: a path of turns ``(key, sum)`` below depth ``top``, where the
    turns so far are ``above``. Every batch but the first is three times as large as those before it."""
    root = F.struct(F.lit(0).cast("decimal(38,0)").alias("key"), F.lit(0).cast("long").alias("sum"))
    turn = F.struct("key", "sum")
    piece = F.floor((F.col("depth") - 1) / SPAN).cast("int")
    # The last turn of a piece is also what stands above the next one.
    rows = openings.select("conv_id", "depth", turn.alias("turn"), F.explode(
        F.when(F.col("depth") % SPAN == 0, F.array(piece, piece + 1)).otherwise(F.array(piece))).alias("piece"))
    listed = F.array_sort(F.collect_list(F.struct("depth", "turn")))
    has_above = F.get("x", F.lit(0))["depth"] == F.col("piece") * SPAN
    pieces = rows.groupBy("conv_id", "piece").agg(listed.alias("x")).select(
        "conv_id", (F.col("piece") * SPAN).alias("top"),
        F.when(has_above, F.get("x", F.lit(0))["turn"]).otherwise(root).alias("above"),
        F.when(has_above, F.slice("x", 2, SPAN)).otherwise(F.col("x"))["turn"].alias("path")).where(F.size("path") > 0).checkpoint()
    dealt = F.pmod(F.xxhash64("conv_id"), F.lit(4 ** (batches - 1)))
    edges = None
    for i in range(batches):
        batch = pieces.where((dealt < 4 ** i) & (dealt >= (4 ** (i - 1) if i else 0)))
        if edges is None:
            edges = pieces.select("top", "above", "path").limit(0)
            placed = batch.select("*", F.col("top").alias("left"), F.lit(None).cast("decimal(38,0)").alias("inside"))
        else:
            placed = _place(batch, edges).checkpoint()
        edges = _insert(edges, placed).checkpoint()
    return edges


def _subtree_totals(nodes: DataFrame, links: DataFrame, sums: list[str]) -> DataFrame:
    """Per ``node`` the ``sums`` and the smallest ``conv_id`` of all nodes below
    it and itself. ``links (node, up)`` leads to parents. Each round sends the
    totals twice as far up, so rounds grow with the logarithm of the depth."""
    links = links.checkpoint()
    while not links.isEmpty():
        sent = links.join(nodes, "node").drop("node").withColumnRenamed("up", "node").select(nodes.columns)
        nodes = nodes.union(sent).groupBy("node").agg(*(F.sum(c).alias(c) for c in sums), F.min("conv_id").alias("conv_id")).checkpoint()
        links = links.join(links.select(F.col("node").alias("up"), F.col("up").alias("next")), "up").select("node", F.col("next").alias("up")).checkpoint()
    return nodes


def prefix_trie(turns: DataFrame, members: DataFrame | None = None, batches: int = 2) -> Trie:
    """The trie of all conversations in ``turns`` (as ``turns_in_order`` gives them).

    ``members (conv_id)`` also names conversations without turns; they end at the
    root, which has depth 0 and no parent. Per node: the smallest ``conv_id`` of
    the conversations that begin with it (and that of its parent), how many
    there are, its children, the leaves below it, and the words that need not be
    read again: for it and each node below, those of its last turn times all
    conversations there but one. No conversation, no nodes."""
    checkpoint_root(turns.sparkSession)
    openings = _openings(turns).checkpoint()
    last = openings.groupBy("conv_id").agg(F.max(F.struct("depth", "key", "sum")).alias("x"))
    members = last.select("conv_id") if members is None else members.select("conv_id").distinct()
    root = F.lit(0).cast("decimal(38,0)")
    ends = members.join(last, "conv_id", "left").select(
        "conv_id", F.coalesce("x.key", root).alias("node"), F.coalesce("x.sum", F.lit(0)).alias("read")).checkpoint()
    groups = ends.groupBy("node").agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"), F.sum("read").alias("read"))
    # Of equal conversations only one is inserted.
    edges = build_edges(openings.join(groups.select("conv_id"), "conv_id"), batches)

    children = edges.groupBy(F.col("above.key").alias("node")).agg(F.count(F.lit(1)).alias("n_children")).checkpoint()
    own = F.element_at("path", -1)
    tips = edges.select(own["key"].alias("node"), F.col("above.key").alias("up"), (own["sum"] - F.col("above.sum")).alias("words"))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    sums = ["n_convs", "read", "n_leaves", "words"]
    start = (tips.drop("up").join(groups, "node", "left").join(children, "node", "left")
             .select("node", zero("n_convs"), zero("read"), F.isnull("n_children").cast("long").alias("n_leaves"), "words", "conv_id"))
    totals = _subtree_totals(start, tips.select("node", "up").where(F.col("up") != root), sums)

    top = totals.join(tips.where(F.col("up") == root).select("node"), "node").drop("node").union(
        groups.where(F.col("node") == root).select("n_convs", "read", F.lit(0), F.lit(0), "conv_id"))
    top = top.agg(*(F.sum(c).alias(c) for c in sums), F.min("conv_id").alias("conv_id")).where("n_convs > 0")
    top = top.select(root.alias("node"), "n_convs", "read", F.greatest("n_leaves", F.lit(1)).alias("n_leaves"), "words", "conv_id")
    totals = totals.union(top)

    expanded = (edges.withColumn("node", own["key"]).join(totals, "node").join(children, "node", "left")
                .join(totals.select(F.col("node").alias("up"), F.col("conv_id").alias("above_conv_id")), F.col("above.key") == F.col("up"))
                .select("*", F.posexplode("path").alias("i", "turn")))
    at_end = F.col("i") == F.size("path") - 1
    before = F.coalesce(F.get("path", F.col("i") - 1), "above")["sum"]
    # Words of all conversations beyond this turn's start, less one reading of each node there.
    saved = F.col("read") - F.col("n_convs") * before - (F.col("words") - (before - F.col("above.sum")))
    inner = expanded.select(
        F.col("turn.key").alias("node"), (F.col("top") + F.col("i") + 1).cast("long").alias("depth"),
        F.when(F.col("i") == 0, F.col("above_conv_id")).otherwise(F.col("conv_id")).alias("parent_conv_id"), "conv_id", "n_convs",
        F.when(at_end, F.coalesce("n_children", F.lit(0))).otherwise(1).cast("long").alias("n_children"), "n_leaves", saved.alias("saved_words"))
    outer = top.join(children, "node", "left").select(
        "node", F.lit(0).cast("long"), F.lit(None).cast("long"), "conv_id", "n_convs", zero("n_children"), "n_leaves", F.col("read") - F.col("words"))
    return Trie(inner.union(outer), ends.select("conv_id", "node"))


def ids_sha256(ends: DataFrame, block: int = 8192) -> DataFrame:
    """Per ``node`` the SHA-256 of its decimal ``conv_id`` values, rising and
    joined by commas. Ids are joined in blocks by many tasks; what is left for
    the one task that a hash needs is to read the blocks in order."""
    ranked = global_row_number(ends, ["node", "conv_id"], "row")
    blocks = (ranked.groupBy("node", F.floor(F.col("row") / block).alias("block"))
              .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, state = None, None
        for batch in batches:
            done = []
            for node, ids in zip(batch["node"], batch["ids"]):
                if node != now:
                    if state:
                        done.append((now, state.hexdigest()))
                    now, state = node, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if state:
            yield pd.DataFrame([(now, state.hexdigest())], columns=["node", "ends_sha256"])

    return (blocks.repartition("node").sortWithinPartitions("node", "block").select("node", "ids")
            .mapInPandas(hashed, "node decimal(38,0), ends_sha256 string"))
