"""Remove long passages that occur more than once anywhere in the corpus.

A passage is any string of ``length`` bytes. Each has an anchor: the short
string inside it with the smallest hash. Equal passages have equal anchors,
so only texts around anchors that occur again need to be compared:

* The passages of a document that share an anchor form a region. Where a whole
  region occurs again, all of it is repeated.
* The different regions of one anchor are searched together for repeated
  passages, in a suffix order (:mod:`ledgerlens.llm.repeat_search`).
* An anchor with so many different regions that one task should not hold them
  is settled by counting its passages' hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.buffers import byte_view, chunks, mix, span_hashes
from ledgerlens.llm.repeat_search import repeated_starts
from ledgerlens.session import materialize

#: Regions of one anchor that are searched in one task.
_REGIONS = 3000

#: Bytes searched at once, which fits a processor's cache.
_SEARCH_BYTES = 200_000

#: Bytes of text unpacked at once.
_UNPACKED_BYTES = 4 << 20

_CODEC = "zstd"

_PLACE_BITS = np.uint64(32)

#: What names a text: its id, and a hash of it in case that an id is given twice.
_NAME = ["doc", "version"]
_SPAN_SCHEMA = "doc long, version long, low long, high long"


def anchored_regions(data: np.ndarray, offsets: np.ndarray, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """The regions of all texts: row, start, end, anchor hash, region hash.

    A region begins with the first and ends with the last ``length``-byte
    string that has its anchor. Every such string is in one region only.
    """
    sizes = np.diff(offsets)
    rows = np.flatnonzero(sizes >= length)
    if not len(rows):
        return tuple(np.empty(0, np.int64) for _ in range(5))
    places = np.arange(len(data) - anchor + 1)
    hashes = span_hashes(data, places, places + anchor)
    least = (hashes >> _PLACE_BITS << _PLACE_BITS) | places.astype(np.uint64)  # the first of equal hashes
    window, width = length - anchor + 1, 1
    while 2 * width <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < window:
        least = np.minimum(least[: len(least) - (window - width)], least[window - width :])
    inside = np.zeros(len(data) + 1, np.int8)
    inside[offsets[rows]] += 1
    inside[offsets[rows + 1] - length + 1] -= 1
    starts = np.flatnonzero(np.cumsum(inside, dtype=np.int8)[: len(least)])
    at = (least[starts] & np.uint64((1 << 32) - 1)).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
    low, high, at = starts[first], starts[np.append(first[1:], len(starts)) - 1] + length, at[first]
    region = mix(span_hashes(data, low, high) + (at - low).astype(np.uint64))
    row = np.searchsorted(offsets, low, "right") - 1
    return row, low - offsets[row], high - offsets[row], hashes[at].view(np.int64), region.view(np.int64)


def _regions(texts: DataFrame, length: int, anchor: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "body", 2 << 20):
                row, low, high, core, region = anchored_regions(*byte_view(part.column("body")), length, anchor)
                names = [part.column(c).take(pa.array(row)) for c in _NAME]
                yield pa.RecordBatch.from_arrays([*names, *map(pa.array, (low, high, core, region))], [*_NAME, "low", "high", "core", "region"])

    return texts.mapInArrow(find, f"{_SPAN_SCHEMA}, core long, region long")


def _packed(texts: DataFrame) -> DataFrame:
    """``texts`` with each body compressed, and its size as ``n_bytes``.

    Joins write whole texts to disk, where they take the most room.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [pa.compress(body.as_buffer(), _CODEC, asbytes=True) for body in batch.column("body")]
            yield batch.set_column(batch.schema.get_field_index("body"), "body", pa.array(packed, pa.binary()))

    sized = texts.withColumn("n_bytes", F.octet_length("body").cast("long"))
    return sized.mapInArrow(pack, sized.withColumn("body", F.encode("body", "UTF-8")).schema)


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Some rows at a time of a table with packed texts, and their texts' bytes."""
    for batch in batches:
        sizes = batch.column("n_bytes").to_numpy()
        part = np.cumsum(sizes) // _UNPACKED_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
        for start, end in zip(cuts[:-1], cuts[1:]):
            rows = batch.slice(start, end - start)
            yield rows, [pa.decompress(body.as_buffer(), size, _CODEC, asbytes=True) for body, size in zip(rows.column("body"), sizes[start:end].tolist())]


def _cut_out(texts: DataFrame, regions: DataFrame) -> DataFrame:
    """The bytes of ``regions``.

    A row that is in the table twice gives its pieces twice, which is right:
    they are repeated.
    """
    wanted = regions.groupBy(*_NAME).agg(F.collect_list(F.struct("core", "low", "high", "many")).alias("regions"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bodies in _unpacked(batches):
            own = rows.column("regions")
            row, places = pc.list_parent_indices(own), own.flatten()
            core, low, high, many = (places.field(c) for c in ("core", "low", "high", "many"))
            pieces = [bodies[k][a:b] for k, a, b in zip(row.to_pylist(), low.to_pylist(), high.to_pylist())]
            names = [rows.column(c).take(row) for c in _NAME]
            yield pa.RecordBatch.from_arrays([*names, core, low, many, pa.array(pieces, pa.binary())], [*_NAME, "core", "low", "many", "piece"])

    return _packed(texts).join(wanted, _NAME).mapInArrow(cut, "doc long, version long, core long, low long, many boolean, piece binary")


def _search(pieces: DataFrame, length: int) -> DataFrame:
    """Repeated passages among the pieces of each anchor, as spans of their texts."""

    def spans(rows: list[tuple]) -> pa.RecordBatch:
        found = repeated_starts([row[-1] for row in rows], length)
        out = [(doc, version, low + a, low + b) for (doc, version, low, _), starts in zip(rows, found) for a, b in merge(starts, starts + length)]
        return pa.RecordBatch.from_arrays([pa.array([x[k] for x in out], pa.int64()) for k in range(4)], [*_NAME, "low", "high"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held, last = [], 0, None
        for batch in batches:
            for core, *row in zip(*(column.to_pylist() for column in batch.columns)):
                if held > _SEARCH_BYTES and core != last:
                    yield spans(rows)
                    rows, held = [], 0
                rows.append(row)
                held, last = held + len(row[-1]), core
        if rows:
            yield spans(rows)

    ordered = pieces.repartition("core").sortWithinPartitions("core").select("core", *_NAME, "low", "piece")
    return ordered.mapInArrow(search, _SPAN_SCHEMA)


def _count(pieces: DataFrame, length: int) -> DataFrame:
    """The same for anchors with very many pieces: count every passage's hash."""

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "piece", 1 << 20):
                data, offsets = byte_view(part.column("piece"))
                n = np.diff(offsets) - length + 1
                row = np.repeat(np.arange(len(n)), n)
                start = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
                hashes = span_hashes(data, offsets[row] + start, offsets[row] + start + length).view(np.int64)
                core, *names = (part.column(c).take(pa.array(row)) for c in ("core", *_NAME))
                low = part.column("low").to_numpy()[row] + start
                yield pa.RecordBatch.from_arrays([*names, pa.array(low), pa.array(low + length), core, pa.array(hashes)], [*_NAME, "low", "high", "core", "passage"])

    each = pieces.mapInArrow(passages, f"{_SPAN_SCHEMA}, core long, passage long")
    again = each.groupBy("core", "passage").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    return each.join(again, ["core", "passage"]).select(*_NAME, "low", "high")


def merge(low: np.ndarray, high: np.ndarray) -> list[tuple[int, int]]:
    """Unite spans that overlap or touch; ``low`` and ``high`` in any order."""
    if not len(low):
        return []
    order = np.argsort(low, kind="stable")
    low, high = low[order], np.maximum.accumulate(high[order])
    new = np.concatenate(([True], low[1:] > high[:-1]))
    return list(zip(low[new].tolist(), high[np.append(np.flatnonzero(new)[1:], len(low)) - 1].tolist()))


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is left of each text without its spans, and the spans united."""
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    for rows, bodies in _unpacked(batches):
        kept, removed = [], []
        for body, own in zip(bodies, rows.column("spans")):
            spans = merge(own.values.field("low").to_numpy(), own.values.field("high").to_numpy()) if own.is_valid else []
            ends = [0, *(e for _, e in spans)]
            starts = [*(s for s, _ in spans), len(body)]
            kept.append(b"".join(body[a:b] for a, b in zip(ends, starts)))
            removed.append([{"start": a, "end": b} for a, b in spans])
        columns = [rows.column("doc_id"), rows.column("n_bytes"), pa.array(kept, pa.binary()), pa.array(removed, pa.list_(span))]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "kept", "removed"])


def repeated_spans(texts: DataFrame, length: int, anchor: int) -> DataFrame:
    """Spans of repeated passages: ``doc, version, low, high``, possibly overlapping.

    ``texts`` has ``doc``, ``version`` and ``body``; the first two are equal
    only for equal texts.
    """
    spark = texts.sparkSession
    regions = materialize(spark, _regions(texts, length, anchor))
    # Written first: a join splits a very common anchor over tasks only if neither side is aggregated in between.
    again = materialize(spark, regions.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").drop("n"))
    regions = materialize(spark, regions.join(again, "core"))
    kinds = regions.groupBy("core", "region").agg(F.count("*").alias("n"), F.min(F.struct(*_NAME, "low", "high")).alias("one"))
    kinds = materialize(spark, kinds)
    whole = regions.join(kinds.where("n > 1").select("core", "region"), ["core", "region"]).select(*_NAME, "low", "high")
    several = kinds.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core", (F.col("n") > _REGIONS).alias("many"))
    pieces = materialize(spark, _cut_out(texts, kinds.join(several, "core").select("core", "one.*", "many")))
    return whole.union(_search(pieces.where("not many"), length)).union(_count(pieces.where("many"), length))


def remove_repeats(docs: DataFrame, length: int = 400, anchor: int = 128) -> DataFrame:
    """Cut every byte out that lies in a ``length``-byte string found elsewhere too.

    ``docs`` has ``doc_id`` and ``text``; a string counts as found elsewhere
    if it also starts at any other place, in the same text or another, whether
    or not that place is cut as well. Returns one row per input row:
    ``doc_id``, ``n_bytes`` (of the UTF-8 text, 0 if null), ``kept`` (the
    remaining bytes; a cut can fall inside a character) and ``removed`` (the
    spans cut, in bytes, ascending and apart). ``anchor`` must be shorter than
    ``length``; it changes the effort, not the result.
    """
    body = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", F.coalesce("doc_id", F.lit(0)).cast("long").alias("doc"), F.xxhash64(body).alias("version"), body.alias("body"))
    spans = repeated_spans(texts.drop("doc_id"), length, anchor)
    spans = spans.groupBy(*_NAME).agg(F.collect_list(F.struct("low", "high")).alias("spans"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return _packed(texts).join(spans, _NAME, "left").mapInArrow(
        _without, f"doc_id {kind}, n_bytes long, kept binary, removed array<struct<start: long, end: long>>"
    )
