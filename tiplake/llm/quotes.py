"""Conversations from messages that quote each other.

Mail and forum exports often lack reply links, but replies quote what they
answer. Quoted lines are told apart by their level, hashed, and looked up
among the messages' own lines; the links give conversations in reply order,
without the quotes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiplake.operators.windows import global_row_number
from tiplake.session import checkpoint_root

_MARKS = r"^(\s{0,3}>)+"
#: The line that mail programs put above a quote.
_ATTRIBUTION = r"(?i)^\s*(on|am|le|el)\s.{1,200}\s(wrote|schrieb|écrit|escribió)\s?.{0,200}:\s*$"


def lines_by_level(text: str = "text") -> F.Column:
    """The lines of a message as ``(level, line)``: how many quotes deep, and
    the line without its quote marks."""
    def parsed(line):
        marks = F.regexp_extract(line, _MARKS, 0)
        return F.struct(F.length(F.regexp_replace(marks, r"[^>]", "")).alias("level"),
                        F.substr(line, F.length(marks) + 1).alias("line"))
    return F.transform(F.split(F.coalesce(F.col(text), F.lit("")), r"\r?\n"), parsed)


def _at_level(lines: str, level: int) -> F.Column:
    return F.transform(F.filter(lines, lambda x: (x["level"] == level) & ~x["line"].rlike(_ATTRIBUTION)), lambda x: x["line"])


def _plain(line) -> F.Column:
    """A line without regard to case, punctuation and space."""
    return F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", "")


def _hashes(lines) -> F.Column:
    """Hash of all lines together and of each line. Empty ones have none."""
    plain = F.filter(F.transform(lines, _plain), lambda x: x != "")
    whole = F.array_join(plain, "")
    return F.when(F.size(plain) > 0, F.transform(F.concat(F.array(whole), plain), lambda x: F.xxhash64(x)))


def _quoted(lines: str) -> F.Column:
    """What a message quotes, as ``(level, order, passage)``: all of the first
    level together, and each line of every level."""
    first = F.coalesce(_hashes(_at_level(lines, 1)), F.array().cast("array<bigint>"))
    deeper = F.filter(lines, lambda x: (x["level"] > 1) & (_plain(x["line"]) != "") & ~x["line"].rlike(_ATTRIBUTION))
    entry = lambda level, i, passage: F.struct(level.cast("int").alias("level"), i.alias("order"), passage.alias("passage"))
    return F.concat(F.transform(first, lambda x, i: entry(F.lit(1), i, x)),
                    F.transform(deeper, lambda x, i: entry(x["level"], i, F.xxhash64(_plain(x["line"])))))


def _parents(messages: DataFrame, slice_rows: int) -> DataFrame:
    """``(message_id, parent_id)`` for messages that quote an earlier one.

    Passages are looked up among the latest earlier messages that have them as
    their own. The passage that counts is one of the lowest level found, and of
    these the one that the fewest messages have, so that a greeting that many
    share does not decide. The search runs in slices of ``slice_rows`` messages; what came
    before a slice enters it as one row per passage, so that a passage of very
    many messages is spread over tasks."""
    sliced = messages.withColumn("slice", F.floor(F.col("position") / slice_rows))
    own = sliced.select(F.explode(F.array_distinct("own")).alias("passage"), "slice", "position", F.lit(1).alias("is_own"), "message_id",
                        F.lit(None).cast("int").alias("level"), F.lit(None).cast("int").alias("order"))
    asked = sliced.select(F.inline("quoted"), "slice", "position", "message_id")
    rows = own.unionByName(asked.withColumn("is_own", F.lit(0)))
    message = F.when(F.col("is_own") == 1, F.col("message_id"))
    near = F.last(message, ignorenulls=True).over(
        Window.partitionBy("passage", "slice").orderBy("position", "is_own").rowsBetween(Window.unboundedPreceding, -1))
    ends = own.groupBy("passage", "slice").agg(F.max_by("message_id", "position").alias("latest"), F.count(F.lit(1)).alias("n"))
    steps = ends.select("passage", "slice").union(asked.select("passage", "slice")).distinct().join(ends, ["passage", "slice"], "left")
    before = steps.select("passage", "slice", F.last("latest", ignorenulls=True).over(
        Window.partitionBy("passage").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
        F.sum("n").over(Window.partitionBy("passage")).alias("owners"))
    return (rows.withColumn("near", near).where("is_own = 0").join(before, ["passage", "slice"], "left")
            .withColumn("parent_id", F.coalesce("near", "before")).where("parent_id is not null")
            .groupBy("message_id").agg(F.min_by("parent_id", F.struct("level", "owners", "order")).alias("parent_id")))


def _roots(parents: DataFrame) -> DataFrame:
    """``(message_id, root, depth)`` from ``(message_id, parent_id)``. Each
    round doubles the steps that a message looks up its line of replies;
    messages that have found their root take no further part."""
    is_root = F.col("parent_id").isNull()
    now = parents.select("message_id", F.coalesce("parent_id", "message_id").alias("root"),
                         F.when(is_root, 0).otherwise(1).cast("long").alias("depth"), is_root.alias("found")).checkpoint()
    while not now.where("not found").isEmpty():
        above = now.select(F.col("message_id").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"), F.col("found").alias("ends"))
        risen = now.where("not found").join(above, "root").select(
            "message_id", F.col("next").alias("root"), (F.col("depth") + F.col("more")).alias("depth"), F.col("ends").alias("found"))
        now = now.where("found").union(risen).checkpoint()
    return now.drop("found")


def conversations(messages: DataFrame, slice_rows: int = 100_000) -> DataFrame:
    """Per row of ``messages (message_id, text)``, whose ids grow with time:
    ``parent_id`` (the message it answers, or null), ``conversation_id`` (the
    first message of the line of replies), ``turn`` (from 0, each message
    after the one it answers) and ``text`` without quotes.

    A message answers the latest earlier one whose own words it quotes, as a
    whole or by line; where several match, the rarest line decides. If the message
    quoted at the first level is lost, one that is quoted deeper takes its place. Rows that share
    an id are one message with several texts, of which the largest set of
    passages counts. Rows without an id have nulls but for the text. A null
    text is an empty one."""
    checkpoint_root(messages.sparkSession)
    parsed = messages.select("message_id", lines_by_level().alias("lines"))
    light = (parsed.where("message_id is not null")
             .select("message_id", F.struct(_hashes(_at_level("lines", 0)).alias("own"), _quoted("lines").alias("quoted")).alias("x"))
             .groupBy("message_id").agg(F.max("x").alias("x")).select("message_id", "x.*"))
    placed = global_row_number(light, ["message_id"], "position")
    linked = placed.select("message_id").join(_parents(placed, slice_rows), "message_id", "left").checkpoint()
    ordered = global_row_number(_roots(linked), ["root", "depth", "message_id"], "row")
    turns = (ordered.join(ordered.where("depth = 0").select("root", F.col("row").alias("first_row")), "root")
             .select("message_id", F.col("root").alias("conversation_id"), (F.col("row") - F.col("first_row")).alias("turn")))
    text = F.btrim(F.array_join(_at_level("lines", 0), "\n"), F.lit(" \t\r\n"))
    return (parsed.select("message_id", text.alias("text")).join(linked, "message_id", "left").join(turns, "message_id", "left")
            .select("message_id", "parent_id", "conversation_id", "turn", "text"))
