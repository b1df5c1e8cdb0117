"""The corpus operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import (
    archives, language, long_repeats, mixing, near_duplicates, near_lines, nearest_vectors, positional_index, sharding,
)

SCHEMA = "doc_id long, text string, lang string, source string, score double"
LETTERS = "abcdefghijklmnop"


def _word(rng: random.Random) -> str:
    return "".join(rng.choice(LETTERS) for _ in range(rng.randint(2, 7)))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Invented texts: near copies, shared passages, and odd rows."""
    rng = random.Random(3)
    vocabulary = [_word(rng) for _ in range(400)]
    texts = []
    for _ in range(25):
        base = [rng.choice(vocabulary) for _ in range(rng.randint(30, 120))]
        for edits in range(rng.randint(1, 4)):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            lines = [" ".join(copy[i : i + 11]) for i in range(0, len(copy), 11)]
            texts.append("\n".join(lines))
    texts += [None, "", " \n\t ", "One", "été " * 50, texts[0], "12 34 !", " ".join(rng.choice(vocabulary) for _ in range(5000))]
    made = [(i, t, ("en", "fr", None)[i % 3], ("a", "b", None)[i % 3], 0.5) for i, t in enumerate(texts)]
    return made + [made[2], made[2], (None, texts[1], "en", "a", None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())


def test_long_repeats_are_cut(docs, rows, empty):
    length = 60
    bodies = [(i, (t or "").encode()) for i, t, *_ in rows]
    seen: dict[bytes, int] = {}
    for _, b in bodies:
        for k in range(len(b) - length + 1):
            seen[b[k : k + length]] = seen.get(b[k : k + length], 0) + 1
    expected = []
    for i, b in bodies:
        gone = set()
        for k in range(len(b) - length + 1):
            if seen[b[k : k + length]] > 1:
                gone.update(range(k, k + length))
        expected.append((i, len(b), bytes(x for k, x in enumerate(b) if k not in gone)))
    found = [(r.doc_id, r.n_bytes, bytes(r.kept)) for r in long_repeats.remove_repeats(docs, length, anchor=20).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert long_repeats.remove_repeats(empty).count() == 0


def test_frequent_anchors_are_counted_instead(docs, monkeypatch):
    usual = {(r.doc_id, bytes(r.kept)) for r in long_repeats.remove_repeats(docs, 60, anchor=20).collect()}
    monkeypatch.setattr(long_repeats, "_REGIONS", 1)
    assert {(r.doc_id, bytes(r.kept)) for r in long_repeats.remove_repeats(docs, 60, anchor=20).collect()} == usual


def test_texts_are_joined_compressed_for_long_repeats(docs, monkeypatch):
    join, joined = type(docs).join, []

    def measured(left, *others):
        if "body" in left.columns:
            joined.append(left.agg(F.sum(F.octet_length("body"))).first()[0])
        return join(left, *others)

    monkeypatch.setattr(type(docs), "join", measured)
    long_repeats.remove_repeats(docs, 60, anchor=20)
    assert len(joined) == 2
    assert max(joined) < 0.8 * docs.agg(F.sum(F.octet_length("text"))).first()[0]


def test_near_duplicates_match_all_pairs(docs, rows, empty):
    sets = {}
    for i, t, *_ in rows:
        w = _words(t)
        if i is not None and w:
            sets[i] = {tuple(w[k : k + 3]) for k in range(len(w) - 2)} or {tuple(w)}
    component = {i: i for i, *_ in rows}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if component[a] < component[b] and 10 * len(sets[a] & sets[b]) >= 8 * len(sets[a] | sets[b]):
                    component[b] = component[a]
                    changed = True
    found = near_duplicates.near_duplicate_groups(docs, shingle_words=3).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: r.component_id for r in found} == component
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_links_join_components_once():
    """Four sets in a chain, of which the second and third are known to be linked."""
    sets = [np.arange(k, k + 20, dtype=np.int64) for k in (0, 2, 4, 6)]
    block = near_duplicates.Linked([10, 13], [10, 13], [sets[0], sets[3]], 80)
    assert list(block.links(11, 11, sets[1])) == [(10, 11)]
    assert list(block.links(12, 11, sets[2])) == [(13, 12)]
    assert list(block.links(10, 10, sets[0])) == []


def test_links_grow_with_the_documents(spark, monkeypatch):
    """Groups of near copies, many of which are just too different from each other."""
    found, links = [], near_duplicates._missing_links
    monkeypatch.setattr(near_duplicates, "_missing_links", lambda *args: found.append(links(*args)) or found[-1])
    monkeypatch.setattr(near_duplicates, "_BLOCK", 3000)
    rng = random.Random(8)
    for copies in (40, 160):
        made = []
        for group in range(3):
            base = [_word(rng) for _ in range(100)]
            for _ in range(copies):
                text = list(base)
                for at in rng.sample(range(100), 4):
                    text[at] = _word(rng)
                made.append(text)
        table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(made)], "doc_id long, text string")
        grouped = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(table, shingle_words=2).collect()}
        sets = [{tuple(t[k : k + 2]) for k in range(99)} for t in made]
        component = list(range(len(made)))
        for a in range(len(made)):
            for b in range(a):
                if component[a] != component[b] and 10 * len(sets[a] & sets[b]) >= 8 * len(sets[a] | sets[b]):
                    low, high = sorted((component[a], component[b]))
                    component = [low if c == high else c for c in component]
        assert grouped == dict(enumerate(component))
        assert found[-1].count() <= 3 * len(made)


def test_phrases_are_found_and_judged(spark, docs, rows, empty, monkeypatch):
    quoted = " ".join(rows[0][1].split()[5:25])
    items = [(1, quoted), (2, "one"), (3, None), (4, "never there at all"), (1, quoted)]
    test = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r for r in positional_index.contamination(docs, test, window=13).collect()}
    assert found[0].item_ids == ["1"] and set(range(5, 25)) <= set(found[0].hits) and found[0].contaminated
    one = next(i for i, t, *_ in rows if t == "One")
    assert found[one].item_ids == ["2"] and found[one].n_words == 1
    assert len(found) == len({r[0] for r in rows})
    monkeypatch.setattr(positional_index, "SLICE_BYTES", 40)
    sliced = positional_index.contamination(docs, test, window=13).collect()
    assert sorted((str(r.doc_id), r.hits, r.item_ids) for r in sliced) == sorted(
        (str(r.doc_id), r.hits, r.item_ids) for r in positional_index.contamination(docs, test).collect()
    )
    assert positional_index.contamination(empty, test).count() == 0
    first, fourth = rows[0][1].split()[0], rows[0][1].split()[3]
    near = positional_index.find_near(positional_index.build_index(docs), [first, fourth], 4).collect()
    assert 0 in {r.doc_id for r in near}


def test_near_lines_keep_the_earliest(spark, empty):
    texts = ["a b c d e f\nshort line", "a b c d e f", "a b X d e f\nnew words come in here", "a b c d e\nq r s t u v", None, "b a c d e f"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.text, r.removed) for r in near_lines.remove_near_lines(docs).collect()}
    assert found == {
        0: (texts[0], []), 1: ("", [0]), 2: ("new words come in here", [0]), 3: ("q r s t u v", [0]), 4: (None, []), 5: (texts[5], []),
    }
    assert near_lines.remove_near_lines(empty).count() == 0


def test_short_lines_go_only_if_repeated_whole(spark):
    texts = ["Read more\n\n今日は天気がいいので散歩に行きました", "Read less\n\nRead more\nnew", "今日は天気がいいので散歩に行きました\n \nNew"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.text, r.removed) for r in near_lines.remove_near_lines(docs).collect()}
    assert found == {0: (texts[0], []), 1: ("Read less\n\nnew", [2]), 2: (" ", [0, 2])}


def test_nearest_vectors_reach_the_recall(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(600, 8))
    vectors[100:200] = vectors[100]  # a third of a group of equal vectors among the queries
    data = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1001, [0.0] * 8), (1002, [float("nan")] * 8)]
    table = spark.createDataFrame(data, "id long, vector array<double>")
    found: dict[int, list[int]] = {}
    for r in nearest_vectors.nearest_vectors(table, F.col("id") % 10 == 0, k=5, leaf_rows=40).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.id)
    hits = 0
    for q in range(0, 600, 10):
        score = vectors @ vectors[q]
        true = [i for i in np.lexsort((np.arange(600), -score.round(9))) if i != q][:5]
        hits += len(set(true) & set(found[q]))
    assert set(found) == set(range(0, 600, 10)) and hits / 300 >= 0.9
    assert nearest_vectors.nearest_vectors(table.where("id >= 1000"), F.lit(True)).count() == 0


def test_nearest_vectors_merge_few_lists_however_many_leaves_are_visited(spark, monkeypatch):
    vectors = np.random.default_rng(2).normal(size=(600, 8))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<double>")
    merge, lists = nearest_vectors._merge, []
    monkeypatch.setattr(nearest_vectors, "_merge", lambda found, k: (lists.append(found.count()), merge(found, k))[1])
    assert nearest_vectors.nearest_vectors(table, F.col("id") % 10 == 0, k=5, leaf_rows=5).count() == 300
    assert max(lists) <= 60 * (spark.sparkContext.defaultParallelism + 1)


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://x/1", "same\r\n\r\nWARC/1.1"), (2, "http://x/2", "same\r\n\r\nWARC/1.1"), (3, "http://x/ 3", None), (4, None, "é")]
    marked = archives.mark_revisits(spark.createDataFrame(pages, "id long, uri string, body string"))
    archives.write_archives(marked, str(tmp_path / "warc"), "2024-01-01T00:00:00Z")
    records = archives.read_archives(spark, str(tmp_path / "warc"))
    payloads = {r.record_id: r.payload for r in records.collect()}
    assert payloads["<urn:capture:2>"] == pages[1][2].encode() and payloads["<urn:capture:1>"] is None
    found = {r.record_id: (r.record_type, r.refers_to, r.payload_bytes) for r in archives.resolve_revisits(records).collect()}
    assert found["<urn:capture:1>"] == ("revisit", "<urn:capture:2>", 16)
    assert found["<urn:capture:3>"] == ("response", None, 0) and found["<urn:capture:4>"][2] == 2


def test_archives_compress_each_record_on_its_own(spark, tmp_path):
    pages = [(i % 40, f"http://x/{i}", f"page {i % 30}") for i in range(50)]  # ids and bodies repeat
    captures = spark.createDataFrame(pages, "id long, uri string, body string").repartition(3)
    archives.write_archives(archives.mark_revisits(captures), str(tmp_path / "warc"), "2024-01-01T00:00:00Z", file_bytes=2000)
    files = [p for p in (tmp_path / "warc").iterdir() if not p.name.startswith(".")]
    assert len(files) > 3 and all(p.name.endswith(".warc.gz") for p in files)
    alone = []
    for rest in (p.read_bytes() for p in files):
        while rest:
            member = zlib.decompressobj(31)
            alone.append(list(archives.parse_records(member.decompress(rest))))
            rest = member.unused_data
    assert len(alone) == 50 and all(len(records) == 1 for records in alone)
    assert sorted(r[0]["target_uri"] for r in alone) == sorted(uri for _, uri, _ in pages)


def test_archives_of_no_captures(spark, tmp_path):
    none = spark.createDataFrame([], "id long, uri string, body string")
    archives.write_archives(archives.mark_revisits(none), str(tmp_path / "warc"), "2024-01-01T00:00:00Z")
    assert archives.read_archives(spark, str(tmp_path / "warc")).count() == 0


def test_language_on_held_out_rows(spark, docs, empty):
    rng = random.Random(5)
    kinds = {"x": "abcdefg", "y": "fghijkl"}
    made = [(i, " ".join("".join(rng.choice(kinds[k]) for _ in range(5)) for _ in range(20)), k) for i in range(200) for k in kinds]
    table = spark.createDataFrame(made, "doc_id long, text string, lang string")
    found = language.identify(table.where("doc_id >= 100"), table.where("doc_id < 100")).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.98 * len(found)
    odd = {r.doc_id: r for r in language.identify(docs, table).collect()}
    assert all(odd[r.doc_id].lang_pred == "und" for r in docs.collect() if not re.search("[^\\W\\d_]", r.text or ""))
    assert language.identify(docs, empty).where("lang_pred != 'und'").count() == 0


def test_mix_meets_its_targets(docs, empty):
    sizes = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    found = mixing.plan_mix(sizes).groupBy("source").agg(F.sum("taken").alias("taken"), F.max("target").alias("target"), F.sum("size").alias("size")).collect()
    assert len(found) == 3
    for r in found:
        assert abs(r.taken - r.target) <= 1 and r.target <= 2 * r["size"] + 1e-6
    assert abs(sum(r.target for r in found) - 1.5 * sum(r["size"] for r in found)) < 1e-3
    assert mixing.plan_mix(sizes.limit(0)).count() == 0 and mixing.mix_documents(empty).count() == 0


def test_mix_tells_documents_without_ids_apart(spark):
    """Half of the documents lack an id; the mix takes one and a half times all words."""
    for texts in ([f"word{i} and more" for i in range(2000)], ["the same words"] * 2000):
        rows = [(i if i % 2 else None, t, "a", i) for i, t in enumerate(texts)]
        table = spark.createDataFrame(rows, "doc_id long, text string, source string, _copy int").repartition(4)
        assert mixing.mix_documents(table).count() == 3000


def test_columns_of_any_name_come_back(spark):
    names = ["n_rows", "row_number", "_spot", "_position", "_source", "_cut", "_copy", "_name", "_language", "row", "key", "number"]
    rows = [(i, f"a text number {i}", "en", "a", *[f"{n}{i}" for n in names]) for i in range(20)]
    table = spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", *names])
    expected = {r[4:] for r in rows}
    for found in (sharding.assign_shards(table, 4), mixing.mix_documents(table, share=1), language.identify(table, table)):
        assert {tuple(r) for r in found.select(*names).collect()} == expected


def test_shards_are_even_and_repeatable(docs, rows, empty):
    found = sharding.assign_shards(docs, 4).select("doc_id", "shard", "slot").collect()
    per_shard = {s: sorted(r.slot for r in found if r.shard == s) for s in range(4)}
    assert all(slots == list(range(len(slots))) for slots in per_shard.values())
    assert max(map(len, per_shard.values())) - min(map(len, per_shard.values())) <= 1 and len(found) == len(rows)
    assert sorted(map(str, found)) == sorted(map(str, sharding.assign_shards(docs.repartition(7), 4).select("doc_id", "shard", "slot").collect()))
    assert sharding.assign_shards(empty).count() == 0
    assert sorted(sharding.permute(np.arange(1000), 1000, 7).tolist()) == list(range(1000))
