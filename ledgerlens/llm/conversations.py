"""Find faults in chat conversations and repair their structure.

Only short facts about each turn are sorted into conversations: its role, its
first fault and a checksum of its text. A conversation becomes a string with a
letter per turn, whose cheapest edits :mod:`ledgerlens.llm.turn_edits` finds.
The edits are then applied to the turns as they stream by in order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerlens.llm.turn_edits import FAULTS, KINDS, ROLES, repair
from ledgerlens.session import materialize

_BLANKS = " \t\n\x0b\x0c\r"
_NEXT = {"user": "assistant"}

#: Repaired turns that are sent on at once, by number and characters.
_ROWS, _CHARACTERS = 10_000, 4 << 20


def _schema(turns: DataFrame, more: str) -> StructType:
    """The conversation id as in ``turns``, and the columns ``more``."""
    return StructType([turns.schema["conv_id"], *StructType.fromDDL(more)])


def _batch(schema: StructType, rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, to_arrow_schema(schema).types)], schema.names)


def _in_order(turns: DataFrame) -> tuple[DataFrame, list[Column]]:
    """Turns without nulls in role and text, and the columns that put a conversation's turns in order.

    Turns of one number are ordered by role, then by the start of their text, then by its checksum.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumns({"start": F.substring("text", 1, 64), "checksum": F.md5("text")})
    return rows, [F.col("turn").asc_nulls_first(), F.col("role"), F.col("start"), F.col("checksum")]


def _kind(fault: Column) -> Column:
    role = F.coalesce(F.array_position(F.array(*map(F.lit, ROLES)), F.substring("role", 1, 1)), F.lit(0))
    role = F.when(role > 0, role).otherwise(len(ROLES)) - 1
    place = role * len(FAULTS) + F.array_position(F.array(*map(F.lit, FAULTS)), fault)
    return F.substring(F.lit(KINDS), place.cast("int"), F.lit(1))


def _conversation_kinds(turns: DataFrame) -> DataFrame:
    """``conv_id, kinds, gaps``: a letter per turn of every conversation, in order."""
    rows, order = _in_order(turns)
    end = F.rtrim("text", F.lit(_BLANKS))
    fault = F.when(end == "", "blank").when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise("")
    # Repeats within a turn number are counted before anything moves.
    same = rows.withColumn("fault", fault).groupBy("conv_id", "turn", "role", "start", "checksum", "fault").agg(F.count("*").alias("copies"))
    said_before = F.row_number().over(Window.partitionBy("conv_id", "role", "checksum").orderBy(F.col("turn").asc_nulls_first())) > 1
    again = F.when(F.col("fault") == "blank", "blank").otherwise("duplicate")
    letters = F.concat(_kind(F.when(F.col("said_before"), again).otherwise(F.col("fault"))), F.repeat(_kind(again), (F.col("copies") - 1).cast("int")))
    judged = same.withColumn("said_before", said_before).select("conv_id", "turn", "role", "start", "checksum", letters.alias("letters"))
    # Sorted over all tasks, so that a long conversation is spread over several.
    judged = judged.repartitionByRange(F.col("conv_id"), *order).sortWithinPartitions(F.col("conv_id"), *order)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("conv_id", "part", "letters")))
            runs = [(conv, list(run)) for conv, run in groupby(rows, itemgetter(0))]
            yield _batch(schema, [(conv, run[0][1], "".join(letters for _, _, letters in run)) for conv, run in runs])

    schema = _schema(turns, "part long, kinds string")
    # The number of a row grows with its place in the order.
    parts = judged.select("conv_id", F.monotonically_increasing_id().alias("part"), "letters").mapInArrow(joined, schema)
    whole = parts.groupBy("conv_id").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("part", "kinds"))), lambda p: p.kinds), "").alias("kinds"))
    numbers = turns.groupBy(F.col("conv_id").alias("_conv")).agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"))
    return whole.join(numbers, F.col("conv_id").eqNullSafe(F.col("_conv"))).select("conv_id", "kinds", F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"))


def find_repairs(turns: DataFrame) -> DataFrame:
    """Faults of every conversation and the cheapest edits that repair it.

    ``turns`` has ``conv_id``, ``turn`` (number, nulls first), ``role`` and
    ``text``; other columns are ignored. A turn's first fault counts: blank (a
    null text is), duplicate (role and text were there before in the
    conversation), or truncated (does not end in ``.``, ``!`` or ``?``). Turns
    with a null ``conv_id`` form a conversation of their own.

    Returns a row per conversation with ``conv_id``; ``gaps`` (missing turn
    numbers); ``blank``, ``duplicate``, ``truncated``; ``illegal`` (neighbours
    whose roles do not follow each other); ``cost`` and ``edits``, the letters
    of :func:`ledgerlens.llm.turn_edits.repair`. An empty table gives no rows.
    """

    @F.arrow_udf("struct<edits: string, cost: bigint>")
    def solve(kinds: pa.Array) -> pa.Array:
        found = [repair(k) for k in kinds.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([e for e, _ in found], pa.string()), pa.array([c for _, c in found], pa.int64())], ["edits", "cost"])

    def count(fault: str) -> Column:
        letters = KINDS[FAULTS.index(fault) :: len(FAULTS)]
        return F.regexp_count("kinds", F.lit(f"[{letters}]")).cast("long").alias(fault)

    roles = F.translate("kinds", KINDS, "".join(role[0] * len(FAULTS) for role in ROLES))
    in_turn = F.regexp_count(roles, F.lit("(?=su|ua|au)"))
    illegal = (F.length("kinds") - 1 - in_turn).cast("long").alias("illegal")
    found = _conversation_kinds(turns).withColumn("repair", solve("kinds"))
    return materialize(turns.sparkSession, found.select("conv_id", "gaps", *map(count, FAULTS[1:]), illegal, "repair.cost", "repair.edits"))


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Repaired turns ``(conv_id, turn, edit, role, text)`` of streamed conversations, each led by its edits."""
    conv, edits, last = None, iter(()), None

    def insertions() -> Iterator[tuple]:
        """Inserted turns before the next edit of an existing turn, which is returned."""
        nonlocal last
        for edit in edits:
            if edit != "I":
                return edit
            last = _NEXT.get(last, "user")
            yield conv, None, edit, last, ""
        return None

    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "edits", "turn", "role", "text"))):
            if row[1] is not None:
                yield from insertions()
                conv, edits, last = row[0], iter(row[1]), None
                continue
            edit = yield from insertions()
            if edit == "D":
                continue
            role = _NEXT.get(last, "user") if edit == "R" else row[3]
            last = {"u": "user", "a": "assistant"}.get(role[:1])
            yield conv, row[2], edit, role, row[4]
    yield from insertions()


def _streamed(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """Every conversation in one task, in order, after a row with its edits.

    One task streams through a conversation, and holds a letter per turn of it.
    """
    rows, order = _in_order(turns)
    lead = repairs.select("conv_id", "edits", F.lit(True).alias("leads"))
    both = rows.withColumn("leads", F.lit(False)).unionByName(lead, allowMissingColumns=True)
    return both.repartition("conv_id").sortWithinPartitions(F.col("conv_id"), F.col("leads").desc(), *order).select("conv_id", "edits", "turn", "role", "text")


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns of all conversations after the edits of :func:`find_repairs`.

    Returns ``conv_id``, ``place`` (from 1), ``turn`` (null if inserted),
    ``edit``, ``role`` and ``text``. Deleted turns have no row. Null roles and
    texts come back empty.
    """
    schema = _schema(turns, "place long").add(turns.schema["turn"]).add("edit", "string").add("role", "string").add("text", "string")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for conv, run in groupby(_edited(batches), itemgetter(0)):
            for place, (_, turn, edit, role, text) in enumerate(run, 1):
                held.append((conv, place, turn, edit, role, text))
                size += len(text)
                if len(held) >= _ROWS or size > _CHARACTERS:
                    yield _batch(schema, held)
                    held, size = [], 0
        yield _batch(schema, held)

    return _streamed(turns, repairs).mapInArrow(apply, schema)


def repaired_digests(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of every repaired conversation that has any turns, as lines ``role:text``."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for conv, run in groupby(_edited(batches), itemgetter(0)):
            total = hashlib.sha256()
            for place, (_, _, _, role, text) in enumerate(run):
                total.update(("\n" * (place > 0) + f"{role}:{text}").encode("utf-8", "surrogatepass"))
            found.append((conv, total.hexdigest()))
            if len(found) >= _ROWS:
                yield _batch(schema, found)
                found = []
        yield _batch(schema, found)

    schema = _schema(turns, "sha256 string")
    return _streamed(turns, repairs).mapInArrow(digest, schema)
