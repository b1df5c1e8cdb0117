"""Language identification with naive Bayes over hashed character n-grams.

Training counts how often each n-gram bucket occurs per language; the model
is a matrix of log probabilities (buckets x languages) small enough to
broadcast. A text's score per language is the sum of its n-grams' rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.buffers import byte_view, chunks

UNDETERMINED = "und"

_ORDERS = (1, 2, 3)
_BUCKETS = 1 << 16
_CHUNK_BYTES = 1 << 20

#: ASCII letters folded to lower case; all other ASCII becomes a space.
_FOLD = np.array([c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256)], np.uint64)


def ngram_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Bucket of the n-gram that starts at each character, per n-gram length.

    Returns one array per length and the rows' offsets in characters. An
    n-gram that would run past the end of its row gets the bucket
    ``_BUCKETS``, which counts for nothing.
    """
    is_start = (data & 0xC0) != 0x80
    is_start[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(is_start)
    ends = np.searchsorted(starts, offsets)
    chars = _FOLD[data[starts]]
    wide = np.flatnonzero(data[starts] >= 0xC0)
    padded = np.concatenate((data, np.zeros(3, np.uint8))).astype(np.uint64)
    inside = np.ones(len(wide), bool)
    for k in (1, 2, 3):  # the character's further bytes
        byte = padded[starts[wide] + k]
        inside = inside & ((byte & np.uint64(0xC0)) == 0x80)
        chars[wide] |= np.where(inside, byte << np.uint64(8 * k), np.uint64(0))
    out = []
    rolling = np.zeros(len(chars), np.uint64)
    for n in range(1, max(_ORDERS) + 1):
        shifted = np.zeros(len(chars), np.uint64)
        shifted[: len(chars) - n + 1] = chars[n - 1 :]
        rolling = (rolling + shifted + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
        if n in _ORDERS:
            bucket = (rolling >> np.uint64(48)).astype(np.int64)
            for back in range(1, n):
                last = ends[1:] - back
                bucket[last[last >= ends[:-1]]] = _BUCKETS
            out.append(bucket)
    return out, ends


def _training_sample(docs: DataFrame, per_language: int) -> tuple[list[str], DataFrame]:
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    names = sorted(sizes)
    if not names:
        return names, labelled.select("text", F.lit(0).alias("code"))
    cells = [c for i, name in enumerate(names) for c in (F.lit(name), F.struct(F.lit(i).alias("code"), F.lit(per_language / sizes[name]).alias("share")))]
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    chosen = labelled.withColumn("_cell", F.create_map(*cells)[F.col("lang")]).where(draw < F.col("_cell.share"))
    return names, chosen.select("text", F.col("_cell.code").alias("code"))


def train(docs: DataFrame, per_language: int = 5000) -> tuple[list[str], np.ndarray]:
    """Fit the model on the labelled rows of ``docs`` (``doc_id, text, lang``).

    About ``per_language`` documents of each language, chosen by a hash of
    their id, are used; all of them where there are fewer. Rows without a
    language or text are left out. Returns the language names and the matrix
    of log probabilities; both are empty if no row is labelled. The driver
    receives one count per language and bucket, whatever the corpus size.
    """
    names, sample = _training_sample(docs, per_language)
    if not names:
        return names, np.zeros((_BUCKETS + 1, 0))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(names) * (_BUCKETS + 1), np.int64)
        for batch in batches:
            for part in chunks(batch, "text", _CHUNK_BYTES):
                grams, ends = ngram_buckets(*byte_view(part.column("text")))
                row = np.repeat(part.column("code").to_numpy().astype(np.int64) * (_BUCKETS + 1), np.diff(ends))
                for bucket in grams:
                    total += np.bincount(row + bucket, minlength=len(total))
        cell = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(total[cell])], ["cell", "n"])

    counts = sample.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    matrix = np.zeros(len(names) * (_BUCKETS + 1))
    matrix[counts["cell"].to_numpy()] = counts["n"].to_numpy()
    matrix = matrix.reshape(len(names), _BUCKETS + 1)
    matrix[:, _BUCKETS] = 0
    matrix += 0.5
    matrix = np.log(matrix / matrix.sum(axis=1, keepdims=True)).T.copy()
    matrix[_BUCKETS] = 0
    return names, matrix


def score_rows(data: np.ndarray, offsets: np.ndarray, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best language of each row and its posterior probability."""
    grams, ends = ngram_buckets(data, offsets)
    total = np.zeros((len(ends) - 1, matrix.shape[1]))
    full = np.flatnonzero(np.diff(ends) > 0)
    for bucket in grams if len(full) else ():
        total[full] += np.add.reduceat(matrix[bucket], ends[full], axis=0)
    weight = np.exp(total - total.max(axis=1, keepdims=True))
    return total.argmax(axis=1), weight.max(axis=1) / weight.sum(axis=1)


def has_letters(text: Column) -> Column:
    """Whether a text has any letter; false if it is null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def language_of(docs: DataFrame, model: tuple[list[str], np.ndarray]) -> Column:
    """Column ``struct<lang, score>`` for the ``text`` of ``docs``.

    A null text, or one without any letter, is ``und`` with score 0, as is
    every text if the model knows no language.
    """
    names, matrix = model
    nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if not names:
        return nothing
    shared = docs.sparkSession.sparkContext.broadcast(matrix)

    @F.arrow_udf("struct<lang: string, score: double>")
    def classify(texts: pa.Array) -> pa.Array:
        best, score = [np.empty(0, np.int64)], [np.empty(0)]
        for part in chunks(pa.RecordBatch.from_arrays([texts], ["text"]), "text", _CHUNK_BYTES):
            b, s = score_rows(*byte_view(part.column(0)), shared.value)
            best.append(b)
            score.append(s)
        lang = pa.array(names, pa.string()).take(pa.array(np.concatenate(best)))
        return pa.StructArray.from_arrays([lang, pa.array(np.concatenate(score))], ["lang", "score"])

    # Marked so that a filter on the result does not score every text a second time.
    return F.when(has_letters(F.col("text")), classify.asNondeterministic()("text")).otherwise(nothing)


def identify(docs: DataFrame, training: DataFrame, per_language: int = 5000) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, by a model of ``training``.

    Existing columns of these names are replaced; all rows and other columns
    are returned.
    """
    found = language_of(docs, train(training, per_language))
    rows = docs.drop("lang_pred", "score").select(F.struct("*").alias("row"), found.alias("found"))
    return rows.select("row.*", F.col("found.lang").alias("lang_pred"), "found.score")
