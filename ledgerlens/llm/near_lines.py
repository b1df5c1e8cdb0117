"""Remove lines that repeat an earlier line of the corpus, but for one word.

Two lines are near if at most one word is inserted, removed or replaced
between them. Such lines have a variant with one word deleted in common (or
one is a variant of the other), so hashes of all variants are grouped, and
every line of a group is compared with the earliest one only. Most lines share
no half with another line and cannot be near one; they are left out first.
In a short line one word is much of what it says, so short lines are removed
only where they repeat an earlier line whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.buffers import Sequences, byte_view, chunks, mix, words
from ledgerlens.llm.tables import stored

#: What names a text: its id, and a hash of it in case that an id is given twice.
_NAME = ["doc", "version"]
_PLACE = [*_NAME, "line"]
_PLACE_SCHEMA = "doc long, version long, line long"

_HALVES = ["head", "tail", "short_head", "short_tail"]

#: Bits that names of texts are marked in: half a million numbers of 64 bits.
_MARKS = 1 << 25


def line_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of all lines: (hashes, line ends among them, row, line number)."""
    breaks = np.flatnonzero(data == 10) + 1
    starts = np.sort(np.concatenate((offsets[:-1], breaks)), kind="stable")
    row = np.searchsorted(offsets, starts, "right") - 1
    # A row that is empty shares its start with the next one.
    own = np.searchsorted(starts, starts, "left") == np.arange(len(starts))
    starts, row = starts[own], row[own]
    inside = starts < offsets[-1]
    starts, row = starts[inside], row[inside]
    hashes, ends = words(data, np.append(starts, len(data)), "space")
    line = np.arange(len(row)) - np.searchsorted(row, row)
    return hashes, ends, row, line


def _half(n: np.ndarray) -> np.ndarray:
    """Words that lines of ``n`` and ``n`` or ``n + 1`` words share at one end if they are near."""
    return np.maximum(n - 1, 0) // 2


def _hashed_lines(texts: DataFrame, least_words: int) -> DataFrame:
    """Hashes of every line that is not blank: of all its words and, from ``least_words`` words on, of its halves."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "body"):
                hashes, ends, row, line = line_words(*byte_view(part.column("body")))
                keep = np.flatnonzero(np.diff(ends))
                start, end = ends[keep], ends[keep + 1]
                every = Sequences(hashes)
                n = end - start
                halves = []
                for size, seed in ((_half(n), 0), (_half(n - 1), 2)):
                    known = (size == _half(n)) & (seed > 0)  # the same half again
                    unused = known | (n < least_words)
                    for k, key in enumerate((every.span(start, start + size), every.span(end - size, end))):
                        halves.append(pa.array(mix(key + np.uint64(k)).view(np.int64), mask=unused))
                names = [part.column(c).take(pa.array(row[keep])) for c in _NAME]
                yield pa.RecordBatch.from_arrays(
                    [*names, pa.array(line[keep]), pa.array(every.span(start, end).view(np.int64)), *halves], [*_PLACE, "whole", *_HALVES]
                )

    return texts.mapInArrow(find, f"{_PLACE_SCHEMA}, whole long, " + ", ".join(f"{c} long" for c in _HALVES))


def _marked(texts: DataFrame, named: DataFrame) -> DataFrame:
    """``texts`` with ``marked``: true for every text named in ``named``, and for few others.

    Texts that are not marked need no join with ``named``, so they need not
    move between executors. The marks take the same small space however many
    names there are; with very many, most texts are marked.
    """
    place = F.pmod(F.xxhash64(*_NAME), F.lit(_MARKS))
    marks = (
        named.select(F.shiftright(place, 6).alias("_group"), (place % 64).cast("int").alias("_bit"))
        .groupBy("_group").agg(F.expr("bit_or(shiftleft(1L, _bit))").alias("_bits"))
    )
    found = texts.withColumn("_group", F.shiftright(place, 6)).join(F.broadcast(marks), "_group", "left")
    marked = F.coalesce(F.getbit("_bits", (place % 64).cast("int")) == 1, F.lit(False))
    return found.withColumn("marked", marked).drop("_group", "_bits")


def _words_of(texts: DataFrame, lines: DataFrame) -> DataFrame:
    """``lines`` (one place each) with ``words``, the hashes of their words.

    A line of a row that is in the table twice comes twice, which does no harm.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "body"):
                hashes, ends, row, line = line_words(*byte_view(part.column("body")))
                first = np.searchsorted(row, np.arange(part.num_rows))
                wanted = part.column("lines")
                owner = np.repeat(np.arange(part.num_rows), np.diff(wanted.offsets.to_numpy()))
                at = first[owner] + wanted.flatten().to_numpy()
                size = ends[at + 1] - ends[at]
                cuts = np.concatenate(([0], np.cumsum(size)))
                index = np.repeat(ends[at] - cuts[:-1], size) + np.arange(cuts[-1])
                names = [part.column(c).take(pa.array(owner)) for c in _NAME]
                yield pa.RecordBatch.from_arrays(
                    [*names, pa.array(line[at]), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(hashes[index].view(np.int64)))],
                    [*_PLACE, "words"],
                )

    wanted = stored(lines.groupBy(*_NAME).agg(F.collect_list("line").alias("lines")), "wanted-lines")
    return _marked(texts, wanted).where("marked").drop("marked").join(wanted, _NAME).mapInArrow(read, f"{_PLACE_SCHEMA}, words array<bigint>")


def _variants(lines: DataFrame) -> DataFrame:
    """Keys under which near lines meet.

    ``role`` 0: the line without its word at some position; lines that meet
    here differ in that word. 1: the whole line, and 2: a line without one
    word; these are near each other only across the two roles.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(k, 2000) for k in range(0, batch.num_rows, 2000)):
                lists = part.column("words")
                ends = lists.offsets.to_numpy().astype(np.int64)
                every = Sequences(lists.flatten().to_numpy().view(np.uint64))
                ends = ends - ends[0]
                row = np.repeat(np.arange(len(lists)), np.diff(ends))
                word = np.arange(len(row))
                start, end = ends[row], ends[row + 1]
                less = every.without(word, start, end)
                keys = np.concatenate((mix(less + (word - start + 1).astype(np.uint64)), every.span(ends[:-1], ends[1:]), less))
                role = np.repeat(np.array([0, 1, 2], np.int8), (len(row), len(lists), len(row)))
                at = pa.array(np.concatenate((row, np.arange(len(lists)), row)))
                yield pa.RecordBatch.from_arrays([*(part.column(c).take(at) for c in _PLACE), pa.array(keys.view(np.int64)), pa.array(role)], [*_PLACE, "key", "role"])

    return lines.mapInArrow(emit, f"{_PLACE_SCHEMA}, key long, role byte").select(F.struct(*_PLACE).alias("place"), "key", "role")


def within_one_edit(left: np.ndarray, right: np.ndarray) -> bool:
    """Whether at most one word is inserted, removed or replaced."""
    n = min(len(left), len(right))
    if max(len(left), len(right)) - n > 1:
        return False
    differs = np.flatnonzero(left[:n] != right[:n])
    head = differs[0] if len(differs) else n
    differs = np.flatnonzero(left[len(left) - n :] != right[len(right) - n :])
    tail = n - 1 - differs[-1] if len(differs) else n
    return bool(head + tail >= max(len(left), len(right)) - 1)


def repeated_lines(texts: DataFrame, least_words: int = 5) -> DataFrame:
    """Places (``doc, version, line``) of lines that are near an earlier one.

    ``texts`` has ``doc``, ``version`` and ``body``. Lines are ordered by
    these columns; whether the earlier line is itself repeated does not
    matter. A line of fewer than ``least_words`` words is near only lines
    with the same words; a blank line is near none.
    """
    place = F.struct(*_PLACE)
    every = stored(_hashed_lines(texts, least_words), "hashed-lines")
    distinct = every.groupBy("whole").agg(F.min(place).alias("first"), F.count("*").alias("n"), *[F.first(c).alias(c) for c in _HALVES])
    distinct = stored(distinct, "distinct-lines")
    halves = distinct.select("first", F.explode(F.array(*_HALVES)).alias("half")).where("half is not null")
    shared = halves.groupBy("half").agg(F.count("*").alias("n")).where("n > 1").select("half")
    candidates = halves.join(shared, "half", "left_semi").select("first.*").distinct()
    lines = stored(_words_of(texts, candidates), "line-words")

    variants = _variants(lines)
    earliest = lambda wanted: F.min(F.when(wanted, F.col("place")))
    groups = variants.groupBy("key").agg(earliest(F.col("role") < 2).alias("plain"), earliest(F.col("role") == 2).alias("cut"), F.count("*").alias("n")).where("n > 1")
    pairs = (
        variants.join(groups, "key")
        .select("place", F.when(F.col("role") == 1, F.col("cut")).otherwise(F.col("plain")).alias("earlier"))
        .where("earlier < place").distinct()
    )
    near = F.arrow_udf(lambda a, b: pa.array([within_one_edit(x.values.to_numpy(), y.values.to_numpy()) for x, y in zip(a, b)], pa.bool_()), "boolean")
    worded = lines.select(place.alias("place"), "words")
    edited = (
        pairs.join(worded, "place").withColumnRenamed("words", "_left")
        .join(worded.withColumnRenamed("place", "earlier").withColumnRenamed("words", "_right"), "earlier")
        .where(near("_left", "_right")).select(F.col("place").alias("first")).distinct()
    )
    gone = distinct.join(edited.withColumn("edited", F.lit(True)), "first", "left").where("edited or n > 1").select("whole", "first", "edited")
    return every.join(gone, "whole").where(F.col("edited").isNotNull() | (place != F.col("first"))).select(*_PLACE)


def remove_near_lines(docs: DataFrame, least_words: int = 5) -> DataFrame:
    """``docs`` (``doc_id, text``) without the lines that are near an earlier line.

    Lines with the words of an earlier line go whatever their length; lines
    that differ from it by a word go if both have ``least_words`` words or
    more. Words are split at ASCII white space, so a line in a script without
    spaces is one word, and only its exact repeats go. Blank lines stay.

    Returns one row per input row: ``doc_id``, ``text`` (its other lines,
    unchanged; null stays null), ``n_lines`` and ``removed``, the numbers of
    the lines taken out, from 0. Documents are ordered by id, null as 0; rows
    with the same id and text are treated alike.
    """
    texts = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(0)).cast("long").alias("doc"), F.xxhash64("text").alias("version"))
    bodies = texts.select(*_NAME, F.coalesce("text", F.lit("")).alias("body"))
    removed = repeated_lines(bodies, least_words).distinct().groupBy(*_NAME).agg(F.array_sort(F.collect_list("line")).alias("removed"))
    removed = stored(removed, "removed-lines")
    marked = _marked(texts, removed)
    found = marked.where("marked").join(removed, _NAME, "left").unionByName(marked.where("not marked").withColumn("removed", F.lit(None).cast("array<bigint>")))
    lines = F.split("text", "\n", -1)
    kept = F.array_join(F.filter(lines, lambda _, i: ~F.array_contains("removed", i.cast("long"))), "\n")
    return found.select(
        "doc_id",
        F.when(F.col("removed").isNull(), F.col("text")).otherwise(kept).alias("text"),
        F.coalesce(F.regexp_count("text", F.lit("\n")) + 1, F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce("removed", F.array().cast("array<bigint>")).alias("removed"),
    )
