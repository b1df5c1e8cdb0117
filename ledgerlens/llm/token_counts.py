"""Count the tokens of texts under a unigram vocabulary, without making them.

A unigram tokenizer cuts each word into the pieces with the highest total
score. For a count, only the best score and the number of pieces up to each
character are kept. An Aho-Corasick automaton lists the pieces that end at a
character in one pass over the word.
"""

from __future__ import annotations

import math

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.buffers import byte_view, chunks, span_hashes, word_spans

#: Stands for the space before a word.
WORD_START = "▁"

#: An unknown character scores this much less than the worst piece.
_UNKNOWN_PENALTY = 10.0

#: Words whose counts a Python worker remembers.
_REMEMBERED = 1_000_000


class Vocabulary:
    """Pieces with scores, and the number of tokens of a word under them.

    Of equally good ways to cut a word, the one whose last piece starts
    earliest counts, and so on at each piece before it, as in the public
    unigram tokenizers. A character that no piece covers gives one token per
    UTF-8 byte if ``bytes_known``; otherwise a run of them is one token.
    """

    def __init__(self, scores: dict[str, float], bytes_known: bool):
        self._scores, self._bytes_known = scores, bytes_known
        self._prepare()

    def __getstate__(self) -> tuple:
        return self._scores, self._bytes_known

    def __setstate__(self, state: tuple) -> None:
        self._scores, self._bytes_known = state
        self._prepare()

    def _prepare(self) -> None:
        self._automaton = ahocorasick.Automaton()
        for piece, score in self._scores.items():
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._unknown = min(self._scores.values()) - _UNKNOWN_PENALTY
        self._known: dict[int, int] = {}

    def count(self, word: str) -> int:
        """Tokens of ``word``, which has no white space; a word start is put before it."""
        text = WORD_START + word
        best = [0.0] + [-math.inf] * len(text)
        pieces = [0] * (len(text) + 1)
        open_run = [False] * (len(text) + 1)
        settled = 0

        def settle(end: int) -> None:
            """Try an unknown character as the last one before each place up to ``end``."""
            nonlocal settled
            while settled < end:
                char = text[settled]
                settled += 1
                if char not in self._scores and best[settled - 1] + self._unknown > best[settled]:
                    best[settled] = best[settled - 1] + self._unknown
                    more = len(char.encode("utf-8", "surrogatepass")) if self._bytes_known else int(not open_run[settled - 1])
                    pieces[settled] = pieces[settled - 1] + more
                    open_run[settled] = True

        for last, (length, score) in self._automaton.iter(text):  # longest first at each place
            if settled < last:
                settle(last)
            total = best[last + 1 - length] + score
            if total > best[last + 1]:
                best[last + 1] = total
                pieces[last + 1] = pieces[last + 1 - length] + 1
        settle(len(text))
        return pieces[-1]

    def count_rows(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokens of each row of UTF-8 text; every distinct word is cut once."""
        starts, ends, rows = word_spans(data, offsets, "space")
        hashes, first, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self._known) > _REMEMBERED:
            self._known.clear()
        counts = np.empty(len(hashes), np.int64)
        for i, (key, start, end) in enumerate(zip(hashes.tolist(), starts[first].tolist(), ends[first].tolist())):
            n = self._known.get(key)
            if n is None:
                n = self._known[key] = self.count(data[start:end].tobytes().decode("utf-8", "replace"))
            counts[i] = n
        total = np.concatenate(([0], np.cumsum(counts[which])))
        return total[rows[1:]] - total[rows[:-1]]


def load_vocabulary(path: str) -> Vocabulary:
    """The pieces of a SentencePiece file.

    A file of merges holds ranks instead of probabilities; piece ``r`` then
    scores ``-log(r)``, its log probability up to a constant if frequencies
    fall with rank as those of words do.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    scores = [model.get_score(i) for i in plain]
    if all(s == -k for k, s in enumerate(scores)):
        scores = [-math.log(k + 1) for k in range(len(plain))]
    return Vocabulary({model.id_to_piece(i): s for i, s in zip(plain, scores)}, sum(map(model.is_byte, ids)) == 256)


def token_count(spark: SparkSession, text: Column, vocabulary: Vocabulary) -> Column:
    """Tokens of a text column; 0 for a null or blank text.

    Words are runs of anything but ASCII white space. The vocabulary is
    broadcast; it has some ten thousand pieces, whatever the corpus.
    """
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        parts = [shared.value.count_rows(*byte_view(part.column(0))) for part in chunks(batch, "text")]
        return pa.array(np.concatenate(parts) if parts else [], pa.int64())

    return count(text)
