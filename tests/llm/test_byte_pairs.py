"""Token ids against the public library that reads the same vocabulary files."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
import tiktoken

from ledgerlens.llm import byte_pairs, queries


@pytest.fixture(scope="module")
def vocabulary():
    return byte_pairs.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def reference(vocabulary):
    ranks, pattern = vocabulary.__getstate__()
    return tiktoken.Encoding("reference", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def test_joined_halves_are_the_whole(vocabulary, reference):
    """Stretches of few different characters, where a border changes the most tokens."""
    rng = random.Random(4)
    for _ in range(600):
        characters = rng.choice(["a", "ab", "aeinrst", "-=", "日本語の", "éx", " \n\t"])
        text = "".join(rng.choice(characters) for _ in range(rng.randint(1, 500)))
        assert vocabulary.encode([text])[0].tolist() == reference.encode_ordinary(text)


def test_long_texts_are_cut_at_borders(vocabulary, reference, monkeypatch):
    monkeypatch.setattr(byte_pairs, "_SLICE", 50)
    rng = random.Random(5)
    words = ["it's", "  ", "\n\n ", "1234", "straße", "...", "x" * 90, "we'll", " ", "\u0085"]
    for _ in range(100):
        text = rng.choice(["", " "]).join(rng.choice(words) for _ in range(200))
        assert vocabulary.encode([text])[0].tolist() == reference.encode_ordinary(text)


def test_columns_round_trip(spark, vocabulary, reference):
    texts = [None, "", " ", "word " * 3000, "a\x00b", "<|endoftext|>", "👩‍👩‍👧 é", "same", "same"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    ids = rows.select("id", byte_pairs.encode(spark, rows.text, vocabulary).alias("ids"))
    found = {r.id: (r.ids, bytes(r.back)) for r in ids.select("*", byte_pairs.decode(spark, ids.ids, vocabulary).alias("back")).collect()}
    assert found == {i: (reference.encode_ordinary(t or ""), (t or "").encode()) for i, t in enumerate(texts)}
    assert rows.limit(0).select(byte_pairs.encode(spark, rows.text, vocabulary)).count() == 0


@pytest.mark.parametrize("sample", ["small_dir", "odd_dir"])
def test_document_digests(spark, reference, request, sample):
    folder = request.getfixturevalue(sample)

    def digests(text):
        ids = reference.encode_ordinary(text or "")
        return len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()

    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    found = queries.document_token_ids(spark, folder).collect()
    assert sorted(map(tuple, found), key=str) == sorted(((d.doc_id, *digests(d.text)) for d in documents), key=str)
