"""Chat formatting with shared beginnings.

Conversations that begin with the same turns share these turns' tokens.  The
turns form prefix trees; a depth-first walk emits each node's tokens once.  A node
carries the place of its tokens in that stream, the position id of its first
token (the tokens before it in its own conversation), and the intervals of the
stream that it attends to besides itself: its ancestors.  So one pass over the
stream trains on every conversation as if it stood alone.

At a node where conversations part, the walk first follows the longest of them to its
end.  So a conversation's turns stand side by side but for the places where it leaves a longer one,
and a node needs one interval for each such place, however many turns come before it.

A turn reads ``<|im_start|>role``, a new line, the text, ``<|im_end|>`` and a new
line.  Inside roles and texts, ``<|`` gets a backslash between its characters, one
more than it had, so no text can pass for a control string and all can be read back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epimart.llm.byte_tokens import byte_encoder
from epimart.session import ensure_checkpoint_dir

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _line(role: str) -> str:
    """A role on one line."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _role(line: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(line))


def format_turn(role: str, text: str) -> tuple[str, str, str]:
    """What stands before the text, the text as written, and what stands after it."""
    return f"{START}{_line(role)}\n", escape(text), f"{END}\n"


def parse_turn(formatted: str) -> tuple[str, str]:
    """The role and text of a formatted turn."""
    line, _, rest = formatted.removeprefix(START).partition("\n")
    return _role(line), unescape(rest.removesuffix(f"{END}\n"))


def chained_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each turn with its node (a digest of all turns up to it), the node before it, and its depth.

    The turns of a chat come one after another, in order; only the last digest is kept.
    """
    chat, node, depth = None, b"", 0
    for batch in batches:
        nodes, before, depths = [], [], []
        for own, role, text in zip(*(batch[c].to_pylist() for c in ("chat", "role", "text"))):
            if own != chat:
                chat, node, depth = own, b"", 0
            before.append(node)
            node = hashlib.blake2b(node + repr((role, text)).encode("utf-8", "surrogatepass"), digest_size=16).digest()
            nodes.append(node)
            depths.append(depth)
            depth += 1
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(nodes, pa.binary()), pa.array(before, pa.binary()), pa.array(depths, pa.int32())],
            [*batch.schema.names, "node", "before", "depth"])


def _chat_turns(turns: DataFrame) -> DataFrame:
    """The turns of all chats with their nodes: chat, conv_id, turns (of the chat), role, text, node, before, depth."""
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    rows = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), text("role"), text("text"),
        F.coalesce(F.col("conv_id").cast("long").cast("string"),
                   F.concat(F.lit("row "), F.monotonically_increasing_id())).alias("chat"))
    counted = rows.withColumn("turns", F.count(F.lit(1)).over(Window.partitionBy("chat")))
    return counted.sortWithinPartitions("chat", "turn", "role", "text").select(
        "chat", "conv_id", "turns", "role", "text").mapInArrow(
        chained_turns, "chat string, conv_id long, turns long, role string, text string, node binary, before binary, depth int")


def _run_places(nodes: DataFrame) -> DataFrame:
    """(run, place, above): where each run of turns comes in the walk, and what lies above it.

    ``place`` sorts a run after the one it leaves, and before those that leave that one earlier.
    ``above`` names the runs above it and the depth at which each is left.  Each step doubles the
    number of runs looked up, so a few joins do.
    """
    first = nodes.groupBy("run").agg(F.min(F.struct("depth", "before")).alias("first")).select(
        F.col("run").alias("own"), "first.before")
    left = nodes.select(F.col("node").alias("before"), F.col("run").alias("up"), F.col("depth").alias("left_at"))
    own = F.concat(F.unhex(F.lpad(F.hex(F.lit(2 ** 31) - F.coalesce("left_at", F.lit(0))), 8, "0")), F.unhex(F.md5("own")))
    none = F.array().cast("array<struct<run:string,left_at:int>>")
    runs = first.join(left, "before", "left").select(
        F.col("own").alias("run"), "up", own.alias("place"),
        F.when(F.col("up").isNull(), none).otherwise(F.array(F.struct(F.col("up").alias("run"), "left_at"))).alias("above")
    ).checkpoint()
    while runs.where("up is not null").head(1):
        upper = runs.select(F.col("run").alias("up"), F.col("up").alias("next"), F.col("place").alias("upper_place"),
                            F.col("above").alias("upper_above"))
        runs = runs.join(upper, "up", "left").select(
            "run", F.col("next").alias("up"), F.concat(F.coalesce("upper_place", F.lit(b"")), "place").alias("place"),
            F.concat(F.coalesce("upper_above", none), "above").alias("above")).checkpoint()
    return runs.drop("up")


def _with_starts(nodes: DataFrame) -> DataFrame:
    """``nodes`` with each one's place in the stream: a running total without a single-task window."""
    partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = nodes.repartitionByRange(partitions, "place", "depth").sortWithinPartitions("place", "depth").drop(
        "place").withColumn("part", F.spark_partition_id()).checkpoint()
    totals = ordered.groupBy("part").agg(F.sum("n_tokens").alias("total"))  # a row per partition
    before = totals.select("part", F.coalesce(F.sum("total").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = 0
        for batch in batches:
            n = batch["n_tokens"].to_numpy()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(at + np.cumsum(n) - n)],
                                             [*batch.schema.names, "start"])
            at += int(n.sum())

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ordered.schema)
    placed = ordered.mapInArrow(place, f"{schema}, start long")
    return placed.join(F.broadcast(before), "part").withColumn("start", F.col("start") + F.col("before")).drop(
        "part", "before")


def format_chats(turns: DataFrame, tokenizer: str) -> tuple[DataFrame, DataFrame]:
    """The token stream of all conversations, and where each of them ends in it.

    ``turns``: conv_id, turn, role and text; null roles and texts are empty, rows of one turn
    number keep an order by role and text.  The stream has a row per tree node: node, start,
    n_tokens, position, attends (array of start and end), ids, loss_from and loss_to, the range of ids
    that trains the model (an assistant's text), and run_start, where the turns begin that stand side by
    side up to this one.  The second table maps chat and conv_id to the last node.  Each row without
    a conv_id is a chat of its own.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    chats = _chat_turns(turns).checkpoint()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(tokenizer)
        for batch in batches:
            ids, low, high = [], [], []
            for role, text in zip(batch["role"].to_pylist(), batch["text"].to_pylist()):
                head, body, tail = (np.frombuffer(encoder.encode(x), "<i4") for x in format_turn(role, text))
                ids.append(np.concatenate([head, body, tail]))
                low.append(len(head))
                high.append(len(head) + len(body) * (role == "assistant"))
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in ("node", "run", "before", "depth")), pa.array([len(i) for i in ids], pa.int64()),
                 pa.array(ids, pa.list_(pa.int32())), pa.array(low, pa.int32()), pa.array(high, pa.int32())],
                ["node", "run", "before", "depth", "n_tokens", "ids", "loss_from", "loss_to"])

    distinct = chats.groupBy("node").agg(
        F.max(F.struct("turns", "chat"))["chat"].alias("run"), F.first("before").alias("before"),
        F.first("depth").alias("depth"), F.first("role").alias("role"), F.first("text").alias("text"))
    nodes = distinct.mapInArrow(encode, "node binary, run string, before binary, depth int, n_tokens long, "
                                        "ids array<int>, loss_from int, loss_to int").checkpoint()
    runs = _run_places(nodes.select("node", "run", "before", "depth"))
    placed = _with_starts(nodes.drop("before").join(runs.select("run", "place"), "run")).checkpoint()
    starts = placed.groupBy("run").agg(F.min("start").alias("run_start"))
    left = runs.select(F.col("run").alias("own"), F.explode("above").alias("up")).select("own", "up.*")
    ends = placed.select("run", F.col("depth").alias("left_at"), (F.col("start") + F.col("n_tokens")).alias("end"))
    spans = left.join(ends, ["run", "left_at"]).join(starts, "run").groupBy("own").agg(F.sort_array(F.collect_list(
        F.struct(F.col("run_start").alias("start"), "end"))).alias("above"))  # one for each run above
    none = F.array().cast("array<struct<start:bigint,end:bigint>>")
    own = F.when(F.col("start") > F.col("run_start"), F.array(
        F.struct(F.col("run_start").alias("start"), F.col("start").alias("end")))).otherwise(none)
    stream = placed.join(starts.join(spans, F.col("run") == F.col("own"), "left").drop("own"), "run").withColumn(
        "attends", F.concat(F.coalesce("above", none), own)).select(
        "node", "start", "n_tokens", F.aggregate("attends", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]
                                                 ).alias("position"), "attends", "ids", "loss_from", "loss_to", "run_start")
    return stream, chats.where(F.col("depth") + 1 == F.col("turns")).select("chat", "conv_id", "node")


def read_chats(stream: DataFrame, ends: DataFrame, tokenizer: str) -> DataFrame:
    """Every turn of every conversation, read back from the stream.

    (chat, conv_id, start, role, text, loss, formatted_chars): ``start`` orders the turns of a chat,
    and ``loss`` is the text under the loss mask.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(tokenizer)
        for batch in batches:
            rows = []
            for ids, low, high in zip(*(batch[c].to_pylist() for c in ("ids", "loss_from", "loss_to"))):
                formatted = encoder.decode(ids)
                rows.append((*parse_turn(formatted), unescape(encoder.decode(ids[low:high])), len(formatted)))
            kinds = (pa.string(), pa.string(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["run_start"], batch["start"], *(pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds))],
                ["run_start", "start", "role", "text", "loss", "formatted_chars"])

    turns = stream.select("run_start", "start", "ids", "loss_from", "loss_to").mapInArrow(
        decode, "run_start long, start long, role string, text string, loss string, formatted_chars long")
    to_here = F.array(F.struct(F.col("run_start").alias("start"), (F.col("start") + 1).alias("end")))
    above = F.filter("attends", lambda s: s["start"] != F.col("run_start"))
    seen = ends.join(stream.select("node", F.explode(F.concat(above, to_here)).alias("span")), "node").select(
        "chat", "conv_id", F.col("span.start").alias("run_start"), "span.end")
    return seen.join(turns, "run_start").where("start < end").drop("run_start", "end")


class _ChatDigest:
    """Counts and digests of one chat, whose turns come in order."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.loss_chars, self.chars = conv_id, 0, 0, 0
        self.said, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, role: str, text: str, loss: str, chars: int) -> None:
        self.said.update(f"{role}\n{text}\n".encode())
        self.loss.update(loss.encode())
        self.turns, self.loss_chars, self.chars = self.turns + 1, self.loss_chars + len(loss), self.chars + chars

    def row(self) -> tuple:
        return self.conv_id, self.turns, self.said.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each chat; its turns come one after another."""
    def made(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names)

    chat, digest = None, None
    for batch in batches:
        rows = []
        columns = (batch[c].to_pylist() for c in ("chat", "conv_id", "role", "text", "loss", "formatted_chars"))
        for own, conv_id, *turn in zip(*columns):
            if own != chat:
                if digest:
                    rows.append(digest.row())
                chat, digest = own, _ChatDigest(conv_id)
            digest.add(*turn)
        yield made(rows)
    if digest:
        yield made([digest.row()])


def chat_digests(turns: DataFrame, tokenizer: str) -> DataFrame:
    """Formats all conversations and reads them back: counts and digests of turns and trained text."""
    stream, ends = format_chats(turns, tokenizer)
    return read_chats(stream.checkpoint(), ends, tokenizer).repartition("chat").sortWithinPartitions("chat", "start").mapInArrow(
        _digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
