"""Web archives in WARC form: write, read, and store repeated payloads once.

Captures are deduplicated by payload digest. Only digests and ids are
grouped to find each payload's original; every other capture of it becomes a
``revisit`` record, which has headers of its own but no payload. On reading,
revisits are joined to the responses they refer to.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from base64 import b32encode
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import takewhile
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage
from pyspark.sql.types import StructType

from ledgerlens.llm.tables import broadcast_if_small, stored

_END = "\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD_SCHEMA = (
    "record_id string, record_type string, target_uri string, date string, payload_digest string, "
    "payload_bytes long, refers_to string, payload binary"
)


def payload_digest(payload: Column) -> Column:
    """Upper-case base32 SHA-1 of a binary column, without padding."""
    hexadecimal = F.sha1(payload)
    digits = [F.lpad(F.conv(F.substring(hexadecimal, 5 * k + 1, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def mark_revisits(captures: DataFrame) -> DataFrame:
    """Decide which captures are stored whole.

    ``captures`` has ``id``, ``uri`` and ``body`` (text, null as empty). Adds
    ``digest`` and ``original``: the largest id with the same payload, or
    null if that is the row's own. Rows that share an id and payload are the
    same capture and all stored; so are rows with a null id if no row with an
    id has their payload.

    Bodies stay where they are while there are few revisits. A longer list of
    revisits is joined by id and digest, so copies of one page spread evenly.
    """
    bodies = captures.withColumn("digest", payload_digest(F.encode(F.coalesce("body", F.lit("")), "UTF-8")))
    heads = stored(bodies.select("id", "digest"), "capture-digests")
    repeated = heads.groupBy("digest").agg(F.max("id").alias("original"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    revisits = heads.join(repeated, "digest").where(~F.col("id").eqNullSafe(F.col("original"))).distinct()
    revisits = stored(revisits.select(F.col("id").alias("_id"), F.col("digest").alias("_digest"), "original"), "revisits")
    same = (F.col("digest") == F.col("_digest")) & F.col("id").eqNullSafe(F.col("_id"))
    return bodies.join(broadcast_if_small(revisits), same, "left").drop("_id", "_digest")


def _urn(id_column: str) -> Column:
    return F.concat(F.lit("<urn:capture:"), F.coalesce(F.col(id_column).cast("string"), F.lit("none")), F.lit(">"))


def _headers(*pairs: tuple[str, Column]) -> Column:
    """``name: value`` lines; a null value leaves its line out."""
    return F.concat(*[F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(_END)), F.lit("")) for name, value in pairs])


@dataclass
class _Staged(WriterCommitMessage):
    """Names of the files that one task has finished."""

    names: list[str]


class _ArchiveWriter(DataSourceArrowWriter):
    """Writes records to a folder beside the archives, and moves the finished files in at the end.

    So a task that is run again, or a job that fails, leaves no record twice.
    """

    def __init__(self, path: str, file_bytes: int):
        self._path, self._file_bytes = path, file_bytes
        self._staging = f"_staging-{uuid4().hex}"

    def _folder(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self._path)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Staged:
        store, folder = self._folder()
        store.create_dir(f"{folder}/{self._staging}")
        names, out = [], None
        for batch in iterator:
            for record in batch.column(0):
                if out is None:
                    names.append(f"{uuid4().hex}.warc.gz")
                    out = store.open_output_stream(f"{folder}/{self._staging}/{names[-1]}", compression=None)
                out.write(gzip.compress(record.as_py().encode(), 6, mtime=0))
                if out.tell() >= self._file_bytes:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        return _Staged(names)

    def commit(self, messages: list[_Staged | None]) -> None:
        store, folder = self._folder()
        store.create_dir(folder)
        for name in (name for message in messages if message for name in message.names):
            store.move(f"{folder}/{self._staging}/{name}", f"{folder}/{name}")
        self._remove_staging(store, folder)

    def abort(self, messages: list[_Staged | None]) -> None:
        self._remove_staging(*self._folder())

    def _remove_staging(self, store: fs.FileSystem, folder: str) -> None:
        if store.get_file_info(f"{folder}/{self._staging}").type != fs.FileType.NotFound:
            store.delete_dir(f"{folder}/{self._staging}")


class ArchiveFormat(DataSource):
    """Write format ``warc``: each row's text becomes a gzip member of its own."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def writer(self, schema: StructType, overwrite: bool) -> _ArchiveWriter:
        return _ArchiveWriter(self.options["path"], int(self.options["fileBytes"]))


def write_archives(captures: DataFrame, path: str, date: str, file_bytes: int = 64 << 20) -> None:
    """Write the result of :func:`mark_revisits` as ``.warc.gz`` files.

    Each record is compressed on its own, so that a reader can start at any
    record's offset. A new file begins after ``file_bytes``. ``path`` may lie
    in any store that pyarrow reaches (local or mounted folders, HDFS, S3,
    GCS). ``date`` is the capture time, such as ``2024-01-31T00:00:00Z``.
    """
    body = F.coalesce("body", F.lit(""))
    revisit = F.col("original").isNotNull()
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_END}"),
        _headers(("Content-Type", F.lit("text/html; charset=utf-8")), ("Content-Length", F.octet_length(body).cast("string"))),
        F.lit(_END),
    )
    block = F.when(revisit, http).otherwise(F.concat(http, body))
    head = _headers(
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", _urn("id")),
        ("WARC-Date", F.lit(date)),
        ("WARC-Target-URI", F.regexp_replace("uri", r"\s", "%20")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        ("WARC-Refers-To", F.when(revisit, _urn("original"))),
        ("WARC-Profile", F.when(revisit, _PROFILE)),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", F.octet_length("_block").cast("string")),
    )
    records = captures.withColumn("_block", block).select(
        F.concat(F.lit(f"WARC/1.1{_END}"), head, F.lit(_END), F.col("_block"), F.lit(2 * _END)).alias("record"))
    captures.sparkSession.dataSource.register(ArchiveFormat)
    records.write.format("warc").mode("append").option("fileBytes", file_bytes).save(path)


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.split(":", 1) for line in lines.decode("utf-8", "replace").split(_END)[1:] if ":" in line)
    return {name.strip().lower(): value.strip() for name, value in pairs}


def parse_records(data: bytes) -> Iterator[dict]:
    """The records of one archive file, compressed or not.

    A record's extent follows from its ``Content-Length`` alone, so a payload
    may hold anything. ``payload_bytes`` and ``payload_digest`` are measured
    on the payload; for a revisit they are what its headers say.
    """
    stream = gzip.open(io.BytesIO(data)) if data[:2] == b"\x1f\x8b" else io.BytesIO(data)
    while lines := b"".join(takewhile(bytes.strip, stream)):
        head = _fields(lines)
        block = stream.read(int(head["content-length"]))
        stream.read(4)
        http, _, payload = block.partition(b"\r\n\r\n")
        record = {
            "record_id": head.get("warc-record-id"), "record_type": head.get("warc-type"), "target_uri": head.get("warc-target-uri"),
            "date": head.get("warc-date"), "refers_to": head.get("warc-refers-to"),
        }
        if record["record_type"] == "revisit":
            digest = head.get("warc-payload-digest", "").removeprefix("sha1:")
            yield record | {"payload_digest": digest, "payload_bytes": int(_fields(http).get("content-length", 0)), "payload": None}
        else:
            digest = b32encode(hashlib.sha1(payload).digest()).decode()
            yield record | {"payload_digest": digest, "payload_bytes": len(payload), "payload": payload}


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """All records of the archive files in ``path``.

    ``payload`` is null for revisits, and for all rows if ``payloads`` is
    false, which keeps them from being sent on.
    """
    names = [c.split()[0] for c in _RECORD_SCHEMA.split(", ")]
    types = {"payload_bytes": pa.int64(), "payload": pa.binary()}
    schema = pa.schema([(c, types.get(c, pa.string())) for c in names])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows, held = [], 0
                for record in parse_records(content.as_py()):
                    if not payloads:
                        record["payload"] = None
                    rows.append(record)
                    held += 500 + len(record["payload"] or b"")
                    if held > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, _RECORD_SCHEMA)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """``records`` with each revisit's payload facts taken from its original.

    Returns ``record_id``, ``record_type``, ``refers_to``, ``payload_digest``
    and ``payload_bytes``. A revisit whose original is missing keeps what its
    own headers say.
    """
    facts = stored(records.select("record_id", "record_type", "refers_to", "payload_digest", "payload_bytes"), "record-facts")
    originals = facts.where("record_type = 'response' and record_id is not null").groupBy(F.col("record_id").alias("refers_to"), F.col("payload_digest")).agg(F.max("payload_bytes").alias("_bytes"))
    return (
        facts.join(originals, ["refers_to", "payload_digest"], "left")
        .select("record_id", "record_type", "refers_to", "payload_digest", F.coalesce("_bytes", "payload_bytes").alias("payload_bytes"))
    )


def capture_id(urn: Column) -> Column:
    """The id that a record id names; null if it names none."""
    return F.regexp_extract(urn, r"^<urn:capture:(-?\d+)>$", 1).try_cast("long")
