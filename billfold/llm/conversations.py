"""Repair the structure of conversations with as few edits as possible.

Messages that are blank or repeat an earlier one go.  Roles are changed and messages
inserted or deleted until user and assistant take turns.  ``audits`` finds the cheapest edits.

Conversations of any length are handled.  Messages are sorted by range over all
partitions and cut into blocks.  Blocks of longer conversations are first summed
up by a few numbers each.  Chaining these tells which states each block lies between.
Then every block is repaired on its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billfold.llm import audits
from billfold.storage import new_run_dir, write_parquet

#: Messages in a block.
BLOCK = 1_000
_BLANKS = r"\x20\x09-\x0D"
_REPAIRED = "audit string, cost long, messages array<struct<role: string, text: string>>"


def _with_faults(messages: DataFrame) -> DataFrame:
    """Distinct messages, how often each stands there, and the first fault of its first copy."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    distinct = messages.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    distinct = distinct.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies"))
    said = F.md5(F.concat_ws("\0", "role", "text"))
    place = F.struct(F.col("turn").isNotNull(), "turn")
    again = (
        distinct.select(F.col("conv_id").alias("same_id"), said.alias("said"), place.alias("place"))
        .groupBy("same_id", "said")
        .agg(F.min("place").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
    )
    found = distinct.join(again, F.col("conv_id").eqNullSafe(F.col("same_id")) & (said == F.col("said")), "left")
    fault = (
        F.when(~F.col("text").rlike(f"[^{_BLANKS}]"), audits.BLANK)
        .when(place > F.col("first"), audits.DUPLICATE)
        .when(~F.col("text").rlike(rf"[.!?][{_BLANKS}]*\z"), audits.TRUNCATED)
        .otherwise(audits.FINE)
    )
    return found.select("conv_id", "turn", "role", "text", "copies", fault.alias("fault"))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut sorted messages into blocks of one conversation each, and sum up those that may not be all of it."""
    part, number = TaskContext.get().partitionId(), 0
    block: list[dict] = []
    current, whole, kind = object(), False, None

    def finished(whole: bool) -> pa.RecordBatch:
        codes = [(m["role"][:1], m["fault"]) for m in block]
        initials = [c[0] for c in codes]
        row = {
            "conv_id": current,
            "part": part,
            "block": number,
            "summary": None if whole else audits.summary(codes),
            "first": initials[0],
            "last": initials[-1],
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            "messages": block,
        }
        message = pa.struct([("role", pa.string()), ("text", pa.string()), ("fault", pa.int32())])
        fields = [("conv_id", kind), ("part", pa.int32()), ("block", pa.int64()), ("summary", pa.list_(pa.int64()))]
        fields += [("first", pa.string()), ("last", pa.string()), ("illegal", pa.int64()), ("messages", pa.list_(message))]
        return pa.RecordBatch.from_pylist([row], pa.schema(fields))

    for batch in batches:
        kind = batch.schema.field("conv_id").type
        for i in range(batch.num_rows):
            conv_id, role, text, copies, fault = (batch.column(c)[i].as_py() for c in ("conv_id", "role", "text", "copies", "fault"))
            if block and conv_id != current:
                yield finished(whole)
                # The first and the last conversation of a partition may go on in another.
                block, number, whole = [], number + 1, True
            current = conv_id
            for copy in range(copies):
                if len(block) == BLOCK:
                    yield finished(False)
                    block, number, whole = [], number + 1, False
                repeated = copy and fault != audits.BLANK
                block.append({"role": role, "text": "" if repeated else text, "fault": audits.DUPLICATE if repeated else fault})
    if block:
        yield finished(False)


def _chained(blocks: pa.Table) -> pa.Table:
    """States before and after each block of one conversation, what to append, and illegal neighbours across blocks."""
    rows = sorted(blocks.to_pylist(), key=lambda r: (r["part"], r["block"]))
    path = audits.chain([r["summary"] for r in rows])
    joints = [0, *(int(a["last"] + b["first"] not in ("su", "ua", "au")) for a, b in zip(rows, rows[1:]))]
    columns = {
        "part": pa.array([r["part"] for r in rows], pa.int32()),
        "block": pa.array([r["block"] for r in rows], pa.int64()),
        "start": pa.array([s for s, _ in path], pa.int32()),
        "end": pa.array([e for _, e in path], pa.int32()),
        "closing": [""] * (len(rows) - 1) + [audits.CLOSING[path[-1][1]]],
        "joint": pa.array(joints, pa.int64()),
    }
    return pa.table(columns)


def repair_conversations(messages: DataFrame) -> DataFrame:
    """Repaired blocks of conversations, from rows of (conv_id, turn, role, text).

    Columns: conv_id, part and block (their order within a conversation), audit (one letter for
    each edit), cost, messages (role and text of those that remain), and how many rows of the
    block were blank, duplicate, truncated, or followed a role that they may not follow (illegal).

    Messages are ordered by turn, nulls first; those with the same turn by role, then text.
    A null role or text counts as empty, and an empty text as blank.  Repeated rows are duplicates.
    Rows without a conv_id form one conversation.  Other columns are ignored.  An empty table
    gives an empty table.
    """
    order = ["conv_id", "turn", "role", "text"]
    kind = dict(messages.dtypes)["conv_id"]
    ordered = _with_faults(messages).repartitionByRange(*order).sortWithinPartitions(*order)
    blocks = ordered.mapInArrow(
        _blocks,
        f"conv_id {kind}, part int, block long, summary array<long>, first string, last string, illegal long, "
        "messages array<struct<role: string, text: string, fault: int>>",
    )
    blocks = write_parquet(blocks, new_run_dir(messages.sparkSession, "conversation-blocks"))
    path = (
        blocks.where("summary is not null")
        .select("conv_id", "part", "block", "summary", "first", "last")
        .groupBy("conv_id")
        .applyInArrow(_chained, "part int, block long, start int, end int, closing string, joint long")
    )

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for block in batch.select(["start", "end", "closing", "messages"]).to_pylist():
                given = block["messages"]
                codes = [(m["role"][:1], m["fault"]) for m in given]
                if block["start"] is None:
                    start, (cost, audit) = audits.EMPTY, audits.cheapest(codes)
                else:
                    start, (cost, audit) = block["start"], audits.between(codes, block["start"], block["end"])
                    audit += block["closing"]
                    cost += audits.INSERT * len(block["closing"])
                left = audits.apply(audit, ((m["role"], m["text"]) for m in given), start)
                found.append({"audit": audit, "cost": cost, "messages": [{"role": r, "text": t} for r, t in left]})
            message = pa.struct([("role", pa.string()), ("text", pa.string())])
            fields = pa.schema([("audit", pa.string()), ("cost", pa.int64()), ("messages", pa.list_(message))])
            new = pa.RecordBatch.from_pylist(found, fields)
            names = ["conv_id", "part", "block", "blank", "duplicate", "truncated", "illegal"]
            yield pa.record_batch([*(batch.column(n) for n in names), *new.columns], [*names, *fields.names])

    def count(fault: int, name: str) -> Column:
        return F.size(F.filter("messages", lambda m: m["fault"] == fault)).cast("long").alias(name)

    counts = [count(audits.BLANK, "blank"), count(audits.DUPLICATE, "duplicate"), count(audits.TRUNCATED, "truncated")]
    illegal = (F.col("illegal") + F.coalesce("joint", F.lit(0))).alias("illegal")
    return (
        blocks.join(path, ["part", "block"], "left")
        .select("conv_id", "part", "block", "start", "end", "closing", "messages", *counts, illegal)
        .mapInArrow(
            repaired,
            f"conv_id {kind}, part int, block long, blank long, duplicate long, truncated long, illegal long, {_REPAIRED}",
        )
    )


def digest_conversations(blocks: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``: conv_id, its sums, the whole audit and repaired_sha256.

    The digest is that of all repaired messages as ``role:text``, joined by newlines.  Messages of
    a conversation pass one task in order, a few at a time, as a digest can't be put together from parts.
    """
    sums = ["blank", "duplicate", "truncated", "illegal", "cost"]
    kind = dict(blocks.dtypes)["conv_id"]

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current: dict | None = None
        done: list[dict] = []

        def close() -> None:
            if current:
                done.append(current | {"audit": "".join(current["audit"]), "repaired_sha256": current["repaired_sha256"].hexdigest()})

        for batch in batches:
            fields = [batch.schema.field("conv_id"), *(pa.field(n, pa.int64()) for n in sums)]
            fields = pa.schema([*fields, pa.field("audit", pa.string()), pa.field("repaired_sha256", pa.string())])
            for row in batch.to_pylist():
                if current is None or row["conv_id"] != current["conv_id"]:
                    close()
                    current = dict.fromkeys(sums, 0) | {"conv_id": row["conv_id"], "audit": [], "repaired_sha256": hashlib.sha256()}
                    joint = ""
                for name in sums:
                    current[name] += row[name]
                current["audit"].append(row["audit"])
                for message in row["messages"]:
                    current["repaired_sha256"].update(f"{joint}{message['role']}:{message['text']}".encode())
                    joint = "\n"
            yield pa.RecordBatch.from_pylist(done, fields)
            done = []
        close()
        if done:
            yield pa.RecordBatch.from_pylist(done, fields)

    return (
        blocks.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part", "block")
        .mapInArrow(digested, f"conv_id {kind}, {', '.join(f'{n} long' for n in sums)}, audit string, repaired_sha256 string")
    )
