"""Copies, near copies, benchmark overlap, packing and the whole pipeline."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabulark.llm import benchmark_overlap, exact_copies, near_copies, packing
from tabulark.llm.queries import tokenizer_json
from tabulark.llm.tokens import TokenIds

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, digest int"
RANDOM = np.random.default_rng(3)


def sentence(n: int) -> str:
    return " ".join(f"w{i}" for i in RANDOM.integers(0, 5000, n))


def edited(text: str, changes: int) -> str:
    words = text.split()
    for at in RANDOM.choice(len(words), changes, replace=False):
        words[at] = f"new{at}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    base = sentence(120)
    return [None, "", "", "Short one.", "short ONE", base, base, base + " ", edited(base, 1),
            edited(base, 2), edited(base, 20), sentence(30_000), "x" * 100_000, "!!! ???",
            *[edited(base, 1) for _ in range(40)], *[sentence(60) for _ in range(20)]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None, "src", None, "clash", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [(None, "no id", None, None, None, None, None)], SCHEMA) \
        .repartition(5).cache()


def words_of(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def test_marks_the_largest_id_of_equal_texts(docs, texts):
    found = {r.doc_id: r for r in exact_copies.mark_copies(docs).collect()}
    assert len(found) == len(texts) + 1
    for i, text in enumerate(texts):
        same = [j for j, t in enumerate(texts) if (t or "") == (text or "")]
        assert (found[i].keep_id, found[i].group_size, found[i].kept) == (max(same), len(same), i == max(same))
        assert found[i].text_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_dropping_copies_keeps_columns_and_single_rows(docs, texts):
    kept = exact_copies.drop_copies(docs.union(docs))
    assert kept.schema.simpleString() == docs.schema.simpleString()
    rows = kept.collect()
    assert len(rows) == len({t or "" for t in texts}) + 1
    assert all(r.kept == "clash" and r.text == texts[r.doc_id] for r in rows if r.doc_id is not None)


@pytest.mark.parametrize("block_sets", [7, near_copies.BLOCK_SETS])
def test_near_copies_match_brute_force(docs, texts, monkeypatch, block_sets):
    monkeypatch.setattr(near_copies, "BLOCK_SETS", block_sets)
    sets = [{tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if (w := words_of(t)) else set()
            for t in texts]
    group, links = list(range(len(texts))), [0] * len(texts)
    for i, j in combinations(range(len(texts)), 2):
        if sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
            links[i], links[j] = links[i] + 1, links[j] + 1
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    found = {r.doc_id: r for r in near_copies.near_copy_classes(docs).collect()}
    assert [found[i].class_id for i in range(len(texts))] == group
    assert [found[i].n_links for i in range(len(texts))] == links
    left = {r.doc_id for r in near_copies.drop_near_copies(docs).collect()}
    assert left == set(group) | {None}


def test_near_copies_among_many_almost_alike(spark):
    passage, texts = sentence(108), []
    for i in range(420):   # 104 shared shingles and 14 own ones: 0.79, or 0.88 for every seventh and its copy
        own = sentence(14)
        texts += [f"{passage} {own}"] + [f"{passage} {own[:own.rindex(' ', 0, len(own) // 2)]} {sentence(7)}"] * (i % 7 == 0)
    sets = [{tuple(w[k:k + 5]) for k in range(len(w) - 4)} for w in map(words_of, texts)]
    group = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        common = len(sets[i] & sets[j])
        if common >= 0.8 * (len(sets[i]) + len(sets[j]) - common):
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    assert 300 < len(set(group)) < len(texts) - 50
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_copies.near_copy_classes(rows).collect()}
    assert [found[i] for i in range(len(texts))] == group


def test_common_shingles_match_set_intersections():
    sets = [np.unique(RANDOM.integers(0, 60, n).astype(np.uint32)) for n in (1, 9, 30, 80, 200, 40)]
    common = near_copies.common_shingles(sets[:2], sets[2:], step=7)
    assert common.tolist() == [[len(np.intersect1d(a, b)) for b in sets[2:]] for a in sets[:2]]


def test_crowded_bucket_keeps_everyone_connected():
    sketches = np.repeat(RANDOM.integers(0, 256, (1, near_copies.SKETCH)), 60, 0).astype(np.uint8)
    for row in sketches:
        row[RANDOM.choice(near_copies.SKETCH, 8)] = 0
    a, b = near_copies.bucket_links(sketches, 0.68)
    group = list(range(60))
    for i, j in zip(a, b):
        low, high = sorted((group[i], group[j]))
        group = [low if g == high else g for g in group]
    assert set(group) == {0} and len(a) < 60 * 6


def test_all_nodes_of_a_hot_bucket_meet(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK_SKETCHES", 100)
    path = list(range(near_copies.RUNS * near_copies.DEPTH))
    nodes = spark.createDataFrame([(i, path) for i in range(600)], "node long, paths array<long>")
    held, met = {}, np.zeros((600, 600), bool)
    for row in near_copies._buckets(nodes).collect():
        held.setdefault(row.bucket, []).append(row.node)
    for members in held.values():
        met[np.ix_(members, members)] = True
    assert met.all() and max(map(len, held.values())) < 300


@pytest.mark.parametrize("block_windows", [7, 200_000])
def test_overlap_matches_brute_force(spark, docs, texts, block_windows):
    long = texts[5].split()
    items = [("a", " ".join(long[10:40])), ("b", "SHORT, one"), ("c", None), ("d", "!!"), (None, texts[5]),
             ("e", sentence(20)), ("a", " ".join(long[10:40]))]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = {r.doc_id: r for r in benchmark_overlap.measure_overlap(
        docs, benchmark, block_windows=block_windows).collect()}
    for i, text in enumerate(texts[:30]):
        words, hit, held = words_of(text), set(), set()
        for item, passage in items:
            p = words_of(passage)
            for window in {tuple(p[k:k + 13]) for k in range(max(1, len(p) - 12))} if p else ():
                for s in range(len(words) - len(window) + 1):
                    if tuple(words[s:s + len(window)]) == window:
                        hit.update(range(s, s + len(window)))
                        held |= {item} - {None}
        row = found[i]
        assert (row.n_words, row.n_hit, row.n_items) == (len(words), len(hit), len(held))
        assert row.items_sha256 == hashlib.sha256(",".join(sorted(held)).encode()).hexdigest()
        assert row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))


def test_packing_round_trip(docs, texts):
    tokenizer, places = Tokenizer.from_str(tokenizer_json()), {}
    rows = packing.pack_documents(docs, tokenizer_json(), group_pieces=400).collect()
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.piece for r in pieces] == list(range(len(pieces)))
        assert sum(r.length for r in pieces) == len(ids) and all(r.length == 2048 for r in pieces[1:])
        for r in pieces:
            assert zlib.crc32(ids[r.start:r.start + r.length].tobytes()) == r.ids_crc32
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for held in places.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(places) <= sum(r.length for r in rows) / 2048 + 3


@pytest.mark.parametrize("text", [" " * 2_000_000, "\n" * 2_000_000, "a" + "\t " * 1_000_000 + "b", "a" * 2_000_000])
def test_very_long_runs_have_the_ids_of_the_tokenizer(text):
    ids = Tokenizer.from_str(tokenizer_json()).encode(text, add_special_tokens=False).ids
    assert TokenIds(tokenizer_json()).encode(text).tolist() == ids


def test_packing_spreads_repeated_rows(spark):
    docs = spark.range(1, 2).select(F.col("id").alias("doc_id"), F.lit("one two").alias("text"))
    docs = docs.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(3000)))).repartition(3)
    rows = packing.pack_documents(docs, tokenizer_json(), group_pieces=500).collect()
    per_group = Counter(r.sequence_id >> 40 for r in rows)
    assert len(rows) == 3000 and len(per_group) == 6 and max(per_group.values()) < 700
    assert len({(r.sequence_id, r.offset) for r in rows}) == 3000


def test_empty_tables(spark, docs):
    none, benchmark = docs.limit(0), spark.createDataFrame([], "item_id long, text string")
    assert exact_copies.mark_copies(none).count() == exact_copies.drop_copies(none).count() == 0
    assert near_copies.near_copy_classes(none).count() == 0
    assert benchmark_overlap.measure_overlap(none, benchmark).count() == 0
    assert not benchmark_overlap.measure_overlap(docs, benchmark).where("contaminated").count()
    assert packing.pack_documents(none, tokenizer_json()).count() == 0


def test_pipeline_runs_from_documents_to_sequences(spark, tiny, odd):
    import corpus_pipeline
    for folder in (tiny, odd):
        packed = corpus_pipeline.run(spark, folder)
        ids = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
        texts = spark.read.parquet(os.path.join(folder, "documents.parquet"))
        assert 0 < len(ids) < texts.count()
