"""Ranked search, mixing of sources and whitening of embeddings."""

from __future__ import annotations

import math
import os
import re
from collections import Counter
from fractions import Fraction

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tabulark.llm import queries, ranked_search, source_mixing, whitening


def words_of(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_search_matches_sql(spark, request, which):
    folder, con = request.getfixturevalue(which), duckdb.connect()
    for name in ("documents", "benchmark"):
        path = os.path.join(folder, f"{name}.parquet")
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    expected = con.sql(queries.SEARCH_SQL).fetchall()
    found = queries.benchmark_search(spark, folder).select("item_id", "rank", "doc_id", "score").collect()
    assert expected and sorted(map(tuple, found)) == sorted(expected)


@pytest.mark.parametrize("block_bytes", [1, 2500, ranked_search.BLOCK_BYTES])
def test_search_matches_brute_force(spark, block_bytes):
    random = np.random.default_rng(4)
    texts = [" ".join(f"w{i}" for i in random.zipf(1.4, n) % 50) for n in random.integers(1, 60, 80)]
    docs = [*enumerate(texts), *enumerate(texts[:20], 100), (200, None), (201, ""), (202, "?!"), (203, "Ünï W3"),
            (204, "w1 " * 40_000), (None, texts[0])]
    items = [("a", "w3 W7, w3 ünï"), ("b", texts[5]), ("b", texts[5]), ("c", None), ("d", "?"), (None, "w1"), ("e", "absent")]
    rows = spark.createDataFrame([(*d, 5) for d in docs], "doc_id long, text string, score int").repartition(7)
    found = ranked_search.search_documents(rows, spark.createDataFrame(items, "item_id string, text string"),
                                           top=12, block_bytes=block_bytes).collect()
    counts = [(d, Counter(words_of(t))) for d, t in docs if words_of(t)]
    length, held = sum(c.total() for _, c in counts), Counter(w for _, c in counts for w in c)
    expected = []
    for item, text in dict.fromkeys(items):
        scores = []
        for doc, c in counts:
            m = 25 + 75 * c.total() * len(counts) // length
            scores.append((-sum(math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * held[w] + 1)))
                                * (10 ** 9 * c[w] // (1000 * c[w] + 8 * m)) for w in words_of(text) if c[w]), doc is None, doc))
        ranked = sorted(s for s in scores if s[0] < 0)[:12]
        expected += [(item, n, doc, -score) for n, (score, _, doc) in enumerate(ranked, 1)]
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)


def test_search_in_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "one")], "item_id string, text string")
    assert ranked_search.search_documents(docs.limit(0), items).count() == 0
    assert ranked_search.search_documents(docs, items.limit(0)).count() == 0


def plain_targets(sizes: list[int]) -> list[float]:
    """Deal 150% of all sizes by weight, again and again over sources below their limit."""
    weights = [(5, 2, 1)[i % 3] for i in range(len(sizes))]
    targets, left = [Fraction(0)] * len(sizes), Fraction(3, 2) * sum(sizes)
    free = set(range(len(sizes)))
    while left and free:
        each, left = left / sum(weights[i] for i in free), Fraction(0)
        for i in sorted(free):
            targets[i] += each * weights[i]
            if targets[i] >= 2 * sizes[i]:
                left += targets[i] - 2 * sizes[i]
                targets[i] = Fraction(2 * sizes[i])
                free.remove(i)
    return [float(t) for t in targets]


@pytest.mark.parametrize("sizes", [[100, 90, 5000, 3], [0, 0], [7], [10, 10, 10, 10, 10, 10, 9999], [1000, 0, 40]])
def test_targets_match_repeated_dealing(spark, sizes):
    rows = [(f"s{i:02}" if i + 1 < len(sizes) else None, s) for i, s in enumerate(sizes)]
    found = source_mixing.source_targets(spark.createDataFrame(rows, "source string, source_size long"))
    assert [r.target for r in found.orderBy("number").collect()] == pytest.approx(plain_targets(sizes))


def test_mix_takes_every_block_once(spark, monkeypatch):
    for name, value in (("BLOCK_WORDS", 50), ("SHARD_BLOCKS", 8), ("SPAN", 3), ("SOURCES", 2)):
        monkeypatch.setattr(source_mixing, name, value)
    random = np.random.default_rng(5)
    rows = [(i, ["a", "b", "b", "b", None, "é"][i % 6], "word " * int(n), 1) for i, n in enumerate(random.integers(0, 40, 900))]
    rows += [(2000, "a", None, 1), (2001, "b", "word one\x0btwo\t\n three", 1), (2002, "b", "x " * 3000, 1), rows[3], rows[3],
             (None, None, "no id", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size int").repartition(5)
    mixed = source_mixing.mix_sources(docs)
    found = mixed.collect()
    assert sorted(map(repr, found)) == sorted(map(repr, mixed.collect()))
    documents, sources, shards = {}, {}, {}
    for r in found:
        documents.setdefault((r.source, r.source_row), []).append(r)
        sources.setdefault(r.source, []).append(r)
        assert (r.shard is None) == (r.place is None) == (r.taken == 0)
        if r.taken:
            shards.setdefault(r.shard, []).append(r)
    assert len(documents) == len(rows) and next(r.size for r in found if r.doc_id == 2001) == 3
    for held in documents.values():
        assert sum(r.taken for r in held) <= 2 * held[0].size
    for held in sources.values():
        assert abs(sum(r.taken for r in held) - held[0].target) <= 0.5
        assert sum(0 < r.taken < r.size for r in held) <= 1
    assert len(shards) > 20
    for held in shards.values():
        assert sorted(r.place for r in held) == list(range(1, len(held) + 1))
    assert source_mixing.mix_sources(docs.limit(0)).count() == 0


def test_shards_are_fair_samples_of_all_blocks():
    blocks, shards = np.array([600, 300, 0, 103]), 100
    dealt = np.array([here for _, here, _ in source_mixing.shard_blocks(blocks, shards, 0, shards, [1])])
    assert (dealt.sum(axis=0) == blocks).all() and set(dealt.sum(axis=1)) == {10, 11}
    # Ten draws of a hypergeometric with share 0.6 have a variance of about 2.4.
    assert 1.5 < dealt[:, 0].var() < 3.6
    part = [here.tolist() for _, here, _ in source_mixing.shard_blocks(blocks, shards, 40, 43, [1])]
    assert part == dealt[40:43].tolist()


@pytest.mark.parametrize("count", [1, 2, 3, 64, 65, 1000])
def test_permutation_holds_every_number(count):
    order = source_mixing.permuted(np.arange(count), count, 7)
    assert sorted(order) == list(range(count))
    assert count < 60 or (order != np.arange(count)).mean() > 0.9


def test_whitening_matches_plain_covariance(spark):
    random = np.random.default_rng(6)
    plain = (random.normal(size=(300, 6)) @ random.normal(size=(6, 6)) + random.normal(size=6) * 9).astype(np.float32)
    plain[:, 4] = 3.5   # a dimension without variance
    rows = [(i, v.tolist(), "x") for i, v in enumerate(plain)]
    odd = [(900, None, "x"), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0], "x"), (902, [math.nan] * 6, "x"),
           (903, [math.inf] * 6, "x"), (904, [], "x"), (905, [1.0, 2.0], "x"), (906, [1e30] * 6, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, component string").repartition(4)
    found = whitening.whiten(table, components=4).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(64 * plain.astype(float)).astype(np.int64) + 1_000_000
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - x.mean(axis=0)) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    z = found["whitened"].to_numpy().reshape(300, 4)
    assert np.allclose(np.abs(z), np.abs(expected), atol=1e-6)
    assert np.allclose(z.T @ z / 300, np.eye(4), atol=1e-9) and found["identity_error"].max() < 1e-9
    assert np.allclose(found["explained"][:4], values[::-1][:4] / values.sum())
    exact = [sum((300 * int(v) - int(s)) ** 2 for v, s in zip(row, x.sum(axis=0))) for row in x]
    assert found["deviation"].tolist() == np.repeat(exact, 4).tolist() and set(found["n"]) == {300}
    assert whitening.whiten(table, components=32).where("vec_id = 0").count() == 5


def test_whitening_of_large_entries_and_small_tables(spark):
    schema = "vec_id long, embedding array<double>"
    far = [(i, [s * 1e9, 1e9 + i]) for i, s in enumerate((1, -1, 1, -1))]
    found = whitening.whiten(spark.createDataFrame(far, schema)).collect()
    assert len(found) == 4 and all(r.deviation is None for r in found)   # the second axis is rounding next to the first
    assert [round(abs(r.whitened), 6) for r in found] == [1.0] * 4
    for rows in ([], [(1, [1.0, 2.0])], [(1, [1.0, 2.0])] * 3, [(1, None)]):
        assert whitening.whiten(spark.createDataFrame(rows, schema)).collect() == []


def test_sums_of_squares_stay_exact():
    y = np.array([[2 ** 40, -3], [2 ** 41, 5]])
    found = {(i, j): v for i, j, v in whitening.squares_of_sums(y)}
    assert found == {(0, 0): 2 ** 80 + 2 ** 82, (1, 1): 34, (0, 1): (2 ** 40 - 3) ** 2 + (2 ** 41 + 5) ** 2}


def test_registered_mix_has_one_row_per_document(spark, odd):
    mixed = queries.source_mix(spark, odd)
    total = spark.read.parquet(f"{odd}/documents.parquet").count()
    sums = mixed.agg(F.count("*"), F.count_distinct("doc_id"), F.sum("taken"), F.sum("size")).first()
    assert sums[0] == sums[1] == total and sums[2] == pytest.approx(1.5 * sums[3], rel=1e-4)
