"""Conversations out of reply trees, as text for training with a loss mask.

Self-joins follow every message up to its root, doubling the distance each time, so a thread
of n messages takes about log2(n) of them.  They carry ids and scores only.  The best branches
of each tree are then walked back down over the same jumps, and their texts joined to them.

A turn is written as ``<turn>role``, a new line, its text and ``</turn>`` with a new line.  Inside roles
and texts a backslash is doubled and the two marks become ``\\o`` and ``\\c`` (in roles also a new line
``\\n``), so every text can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.session import work_dir

OPEN, CLOSE = "<turn>", "</turn>"
_CODES = {OPEN: "\\o", CLOSE: "\\c"}


def escape(text: Column, role: bool = False) -> Column:
    """A text without the marks of a turn."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for mark, code in {**_CODES, **({"\n": "\\n"} if role else {})}.items():
        text = F.replace(text, F.lit(mark), F.lit(code))
    return text


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    def marks(part: Column) -> Column:
        for mark, code in {**_CODES, "\n": "\\n"}.items():
            part = F.replace(part, F.lit(code), F.lit(mark))
        return part
    return F.array_join(F.transform(F.split(text, r"\\\\"), marks), "\\")


def linear_replies(conversations: DataFrame) -> DataFrame:
    """Each turn as the reply to the one before it: ``tree``, ``message``, ``parent`` and ``score``."""
    turns = conversations.select(F.col("conv_id").alias("tree"), "turn").distinct()
    message = turn_id(F.col("turn"))
    before = F.lag(message).over(Window.partitionBy("tree").orderBy(F.col("turn").asc_nulls_first()))
    return turns.select("tree", message.alias("message"), before.alias("parent"), F.lit(0.0).alias("score"))


def turn_id(turn: Column) -> Column:
    """A message id for a turn number, which may be null."""
    return F.coalesce(turn.cast("string"), F.lit(""))


def best_branches(replies: DataFrame, branches: int = 1) -> DataFrame:
    """The messages on the best branches of every tree: ``leaf``, ``node`` and ``place``, rising from the root.

    A branch leads from a message without a parent in the table to one without replies.  Its score is
    the sum of its messages'; ties go to the smaller id of its last message.  Messages that reply to each other
    in a circle have no root and are left out.  Nodes are structs of tree and message id.
    """
    spark, folder = replies.sparkSession, work_dir(replies.sparkSession, "branches")
    node, parent = F.struct("tree", "message"), F.struct("tree", F.col("parent").alias("message"))
    start = replies.groupBy(node.alias("node")).agg(
        F.min(F.when(F.col("parent").isNotNull(), parent)).alias("up"), F.coalesce(F.max("score"), F.lit(0.0)).alias("score"))
    known = start.select(F.col("node").alias("up"), F.lit(True).alias("known"))
    start = start.join(known, "up", "left").select("node", F.when(F.col("known"), F.col("up")).alias("up"), "score", F.lit(1).cast("long").alias("length"))
    step, before = 0, None
    start.write.parquet(f"{folder}/step=0")
    while True:
        # Nodes that have reached their root stay in the step that took them there.
        jumps = spark.read.parquet(folder)
        still = jumps.where(f"step = {step} and up is not null")
        left = still.count()
        if left in (0, before):
            break
        above = jumps.where(f"step = {step} or up is null").select(
            F.col("node").alias("up"), F.col("up").alias("next"), F.col("score").alias("more"), F.col("length").alias("further"))
        step, before = step + 1, left
        (still.join(above, "up").select("node", F.col("next").alias("up"), (F.col("score") + F.col("more")).alias("score"),
                                        (F.col("length") + F.col("further")).alias("length"))
         .write.parquet(f"{folder}/step={step}"))
    answered = jumps.where("step = 0 and up is not null").select(F.col("up").alias("node")).distinct()
    leaves = jumps.where("up is null").join(answered, "node", "left_anti")
    rank = F.row_number().over(Window.partitionBy("node.tree").orderBy(F.desc("score"), "node.message"))
    path = leaves.withColumn("rank", rank).where(F.col("rank") <= branches).select(F.col("node").alias("leaf"), "node", F.col("length").alias("place"))
    for k in reversed(range(step)):
        jump = jumps.where(f"step = {k} and up is not null").select("node", "up")
        both = F.array(F.struct("node", "place"), F.struct(F.col("up").alias("node"), (F.col("place") - 2 ** k).alias("place")))
        path = path.join(jump, "node", "left").select("leaf", F.inline(both)).where("node is not null")
    return path


def format_conversations(messages: DataFrame, replies: DataFrame, branches: int = 1) -> DataFrame:
    """One row per chosen branch: ``tree``, its last message as ``leaf``, ``formatted`` and the spans of its ``loss`` mask.

    ``messages`` has ``tree``, ``message``, ``role`` and ``text``; several rows of one message follow each other by role and
    text.  Null roles and texts count as empty.  ``replies`` is described at ``best_branches``.  ``loss`` holds start and
    length, in characters of ``formatted``, of every text that the assistant says.
    """
    turn = F.concat(F.lit(OPEN), escape(F.col("role"), role=True), F.lit("\n"))
    body = escape(F.col("text"))
    rows = messages.select(F.struct("tree", "message").alias("node"), *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")))
    rows = best_branches(replies, branches).join(rows, "node").select(
        "leaf", "place", "role", "text", turn.alias("head"), body.alias("body"))
    order = Window.partitionBy("leaf").orderBy("place", "role", "text")
    whole = F.concat("head", "body", F.lit(f"{CLOSE}\n"))
    until = F.sum(F.char_length(whole).cast("long")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    start = until - F.char_length("body") - len(CLOSE) - 1
    span = F.when(F.col("role") == "assistant", F.struct(start.alias("start"), F.char_length("body").alias("length")))
    turns = rows.select("leaf", F.struct(F.row_number().over(order).alias("n"), whole.alias("whole"), span.alias("span")).alias("turn"))
    return (turns.groupBy("leaf").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
            .select("leaf.tree", F.col("leaf.message").alias("leaf"), F.array_join("turns.whole", "").alias("formatted"),
                    F.filter("turns.span", lambda s: s.isNotNull()).alias("loss")))


def read_turns(formatted: Column) -> Column:
    """Role and text of every turn of a formatted conversation."""
    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        return F.struct(unescape(F.substring(role, F.lit(len(OPEN) + 1), F.char_length(role))).alias("role"),
                        unescape(F.substring(part, F.char_length(role) + 2, F.char_length(part))).alias("text"))
    parts = F.split(formatted, f"{CLOSE}\n")
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def chat_report(conversations: DataFrame) -> DataFrame:
    """Per conversation, read back from its formatted text: turns and loss, as counts and digests."""
    messages = conversations.select(F.col("conv_id").alias("tree"), turn_id(F.col("turn")).alias("message"), "role", "text")
    made = format_conversations(messages, linear_replies(conversations))
    lost = F.array_join(F.transform("loss", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["length"]))), "")
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (made.select("tree", "formatted", read_turns(F.col("formatted")).alias("turns"), lost.alias("lost"))
            .select(F.col("tree").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
                    F.char_length("lost").cast("long").alias("loss_chars"), F.sha2(F.col("lost").cast("binary"), 256).alias("loss_sha256"),
                    F.char_length("formatted").cast("long").alias("formatted_chars")))
