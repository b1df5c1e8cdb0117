"""The corpus queries on a whole sample, against plain Python over all of its rows."""

from __future__ import annotations

import hashlib
import re
import zlib
from base64 import b32encode
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerlens.llm import queries

BLANK = r"\x20\x09-\x0D"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def documents(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet").collect()


def _lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def _sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def test_benchmark_overlap(spark, folder, documents):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text))

    windows = defaultdict(set)
    for item in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        w = words(item.text)
        for k in range(max(len(w) - 12, min(len(w), 1))):
            windows[tuple(w[k : k + 13])].add(str(item.item_id))
    sizes = {len(w) for w in windows}
    expected = {}
    for d in documents:
        w, hit, items = words(d.text), set(), set()
        for size in sizes:
            for k in range(len(w) - size + 1):
                if found := windows.get(tuple(w[k : k + size])):
                    hit.update(range(k, k + size))
                    items |= found
        expected[d.doc_id] = (len(w), len(hit), len(items), _sha(",".join(sorted(items))), bool(hit) and 20 * len(hit) >= len(w))
    assert {r[0]: tuple(r)[1:6] for r in queries.benchmark_overlap(spark, folder).collect()} == expected


def test_near_duplicate_documents(spark, folder, documents):
    sets, holders = {}, defaultdict(list)
    for d in documents:
        w = re.findall(f"[^{BLANK}]+", _lower(d.text))
        sets[d.doc_id] = {tuple(w[k : k + 4]) for k in range(len(w) - 3)} or ({tuple(w)} if w else set())
        for shingle in sets[d.doc_id]:
            holders[shingle].append(d.doc_id)
    component = {i: i for i in sets}

    def root(i):
        while component[i] != i:
            i = component[i]
        return i

    for a, own in sets.items():
        for b, both in Counter(b for s in own for b in holders[s] if b < a).items():
            if 100 * both >= 80 * (len(own) + len(sets[b]) - both) and root(a) != root(b):
                low, high = sorted((root(a), root(b)))
                component[high] = low
    found = {r.doc_id: tuple(r)[1:4] for r in queries.near_duplicate_documents(spark, folder).collect()}
    assert found == {i: (len(s), root(i), root(i) == i) for i, s in sets.items()}


def test_repeated_passages(spark, folder, documents):
    bodies = {d.doc_id: (d.text or "").encode() for d in documents}
    seen = Counter(hash(b[k : k + 400]) for b in bodies.values() for k in range(len(b) - 399))
    expected = {}
    for i, b in bodies.items():
        kept, spans, end = bytearray(), 0, 0
        for k in range(len(b) + 1):
            repeated = k <= len(b) - 400 and seen[hash(b[k : k + 400])] > 1
            if repeated:
                spans += k > end or end == 0
                end = k + 400
            elif k < len(b) and k >= end:
                kept.append(b[k])
        expected[i] = (len(b), len(b) - len(kept), spans, _sha(bytes(kept)))
    assert {r.doc_id: tuple(r)[1:5] for r in queries.repeated_passages(spark, folder).collect()} == expected


def test_source_mix(spark, folder, documents):
    size = {d.doc_id: len(re.findall(f"[^{BLANK}]+", d.text or "")) for d in documents}
    sources = Counter()
    for d in documents:
        sources[d.source] += size[d.doc_id]
    weights = {s: (3, 1, 2)[k % 3] for k, s in enumerate(sorted(sources, key=lambda s: (s is None, s or "")))}
    open_sources, left, target = dict(weights), 1.5 * sum(sources.values()), {}
    while True:
        full = [s for s, w in open_sources.items() if left * w / sum(open_sources.values()) > 2 * sources[s]]
        if not full:
            break
        for s in full:
            target[s] = 2 * sources[s]
            left -= target[s]
            del open_sources[s]
    target |= {s: left * w / sum(open_sources.values()) for s, w in open_sources.items()}
    taken = Counter()
    for r in queries.source_mix(spark, folder).collect():
        taken[r.source] += r.taken
        assert (r.size, r.source_size) == (size[r.doc_id], sources[r.source]) and 0 <= r.taken <= 2 * r.size
        assert r.target == pytest.approx(target[r.source])
    assert all(abs(taken[s] - t) <= 1 for s, t in target.items())


def test_document_shards(spark, folder, documents):
    found = queries.document_shards(spark, folder).collect()
    texts = {d.doc_id: (d.text or "").encode() for d in documents}
    assert {r.doc_id: (r.size, r.text_crc32) for r in found} == {i: (len(t) + 1, zlib.crc32(t)) for i, t in texts.items()}
    slots = [sorted(r.slot for r in found if r.shard == shard) for shard in range(8)]
    assert all(s == list(range(len(s))) for s in slots) and max(map(len, slots)) - min(map(len, slots)) <= 1


def test_document_languages(spark, folder, documents):
    label = {d.doc_id: d.lang for d in documents}
    found = queries.document_languages(spark, folder).collect()
    assert {r.doc_id: r.held_out for r in found} == {i: zlib.crc32(str(i).encode()) % 4 == 2 for i in label}
    judged = [r.lang_pred == label[r.doc_id] for r in found if r.held_out and r.lang_pred != "und" and label[r.doc_id] not in (None, "und")]
    assert sum(judged) >= 0.9 * len(judged) > 0


def test_page_archives(spark, folder):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    last = {body: page for page, body in sorted(pages.items())}
    expected = {
        p: (len(b), b32encode(hashlib.sha1(b).digest()).decode(), "response" if last[b] == p else "revisit", None if last[b] == p else last[b])
        for p, b in pages.items()
    }
    assert {r.page_id: tuple(r)[1:5] for r in queries.page_archives(spark, folder).collect()} == expected


def test_nearest_embeddings(spark, folder):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect() if r.embedding]
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows], float)
    found = defaultdict(list)
    for r in queries.nearest_embeddings(spark, folder).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    hits = 0
    for q in np.flatnonzero(ids % 20 == 0):
        score = vectors @ vectors[q]
        best = [i for i in np.lexsort((ids, -score)) if i != q][:20]
        near = found.pop(int(ids[q]))
        assert len(near) == 20 and all(s == pytest.approx(score[ids == i][0]) for i, s in near)
        hits += len({i for i, _ in near} & set(ids[best].tolist())) / 20
    assert not found and hits >= 0.9 * (ids % 20 == 0).sum()
