"""Token counts against a public unigram tokenizer with the same vocabulary."""

from __future__ import annotations

import random

import pyarrow as pa
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from ledgerlens.llm.buffers import byte_view
from ledgerlens.llm.token_counts import WORD_START, Vocabulary


def test_counts_equal_the_tokenizer():
    rng = random.Random(2)
    pieces = {c: -rng.randint(1, 4) / 1.0 for c in "abcd" + WORD_START}
    for _ in range(60):  # few distinct scores, so that ties are common
        pieces["".join(rng.choice("abcd" + WORD_START) for _ in range(rng.randint(2, 4)))] = -float(rng.randint(1, 6))
    tokenizer = Tokenizer(models.Unigram([("<unk>", -1.0), *pieces.items()], 0, False))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.Split(Regex("[ \t-\r]+"), "removed"), pre_tokenizers.Metaspace(prepend_scheme="always", split=False)]
    )
    texts = [" ".join("".join(rng.choice("abcdéz") for _ in range(rng.randint(1, 9))) for _ in range(8)) for _ in range(200)] + ["", " \n "]
    expected = [len(tokenizer.encode(t, add_special_tokens=False).ids) for t in texts]
    assert Vocabulary(pieces, False).count_rows(*byte_view(pa.array(texts))).tolist() == expected
