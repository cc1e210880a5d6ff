"""Language, quality, toxicity, personal data, secrets and page text."""

from __future__ import annotations

import hashlib
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabulark.llm import boosted_trees, languages, leaked_secrets, page_text, personal_data, quality, toxicity
from tabulark.llm.nearest_examples import BlockMaxIndex
from tabulark.sources.tables import read_table


@pytest.fixture(scope="module")
def tables(spark, small):
    return read_table(spark, small, "documents"), read_table(spark, small, "labels")


def odd_texts(spark):
    rows = [(1, None), (2, ""), (3, "123 !!"), (3, "123 !!"), (None, "the and of"), (5, "word " * 60_000)]
    return spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, score string") \
        .withColumn("lang", F.lit(None).cast("string"))


def test_languages_of_held_out_texts(spark, tables):
    docs, _ = tables
    judged = languages.identify_languages(docs).join(docs.select("doc_id", "lang"), "doc_id")
    assert judged.where("held_out and lang is not null") \
        .agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    mixed = docs.select("doc_id", "text", "lang").unionByName(odd_texts(spark).drop("score"))
    found = languages.identify_languages(mixed).where("doc_id in (1, 2, 3) or doc_id is null")
    assert [r.lang_pred for r in found.collect()].count("und") >= 4
    assert {r.lang_pred for r in languages.identify_languages(odd_texts(spark)).collect()} == {"und"}


def test_codewords_differ():
    for n in (1, 2, 4, 6, 7, 30):
        codes = languages.codewords(n)
        assert len({tuple(c) for c in codes}) == n


@pytest.mark.parametrize("score, label, least", [(quality.score_quality, "quality", 0.95),
                                                 (toxicity.score_toxicity, "toxic", 0.9)])
def test_scores_of_held_out_texts(spark, tables, score, label, least):
    docs, labels = tables
    judged = score(docs, labels).join(labels, "doc_id").where("held_out")
    assert judged.agg(F.avg((F.col(label) == F.col("predicted")).cast("int"))).first()[0] > least
    for known in (labels, labels.limit(0)):
        rows = score(odd_texts(spark), known).collect()
        assert len(rows) == 6 and all(0 <= r.score <= 1 for r in rows)
    assert score(odd_texts(spark).limit(0), labels).count() == 0


def test_block_max_search_equals_full_search():
    random = np.random.default_rng(1)
    dense = random.random((500, 12)) * (random.random((500, 12)) < 0.4) + np.eye(12)[random.integers(0, 12, 500)]
    dense /= np.linalg.norm(dense, axis=1)[:, None]
    index = BlockMaxIndex([{t: w for t, w in enumerate(row) if w} for row in dense], np.ones(500, int), 12)
    for query in dense[:40]:
        found, cosines = index.nearest({t: w for t, w in enumerate(query) if w}, 9)
        every = (dense @ query).round(12)
        assert found.tolist() == np.lexsort((np.arange(500), -every))[:9].tolist()
        assert np.allclose(cosines, np.sort(every)[::-1][:9])


def test_boosted_trees_walk_like_single_rows():
    random = np.random.default_rng(2)
    x = random.normal(size=(800, 5))
    model = boosted_trees.fit(x, ((x[:, 0] > 0) ^ (x[:, 1] > 0.5)).astype(float), trees=20)
    bins, expected = model.binned(x), []
    for row in bins:
        total = model.prior
        for tree in range(20):
            at = 0
            while at < model.feature.shape[1]:
                at = 2 * at + 1 + int(row[model.feature[tree, at]] > model.cut[tree, at])
            total += model.value[tree, at - model.feature.shape[1]]
        expected.append(1 / (1 + np.exp(-total)))
    assert np.allclose(model.predict(x), expected)
    assert ((model.predict(x) > 0.5) == ((x[:, 0] > 0) ^ (x[:, 1] > 0.5))).mean() > 0.95


# All personal data and credentials below are made up for the tests.
PRIVATE = ["a.b@c.de_x@y.org, 1.2.3.4.5.6.7.8 and 256.1.1.1", "4111 1111 1111 1111 or 4111-1111-1111-1112",
           "+1 (988) 555-2485 é +49 30 1234567 +1 2", "call me: 555-010-2233", "we met on 12/05/2031", None, "",
           "9" * 30_000, "a." * 20_000, "mail bob (at) example (dot) com", "x@y", "ünïcode a@b.co"]


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def luhn(number: str) -> bool:
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10))
               for i, c in enumerate(reversed(number))) % 10 == 0


def test_personal_data_matches_plain_patterns(spark):
    kinds = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]
    docs = spark.createDataFrame(list(enumerate(PRIVATE)), "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    for i, text in enumerate(PRIVATE):
        spans = [f"{kind}:{m.start()}:{m.end()}" for kind, pattern, valid in kinds
                 for m in re.finditer(pattern, text or "") if valid(m[0])]
        assert found[i].base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(found[i].spans.split(",")) | {""}
    assert found[3].spans == "contact:9:21" and "contact" in found[9].spans and found[4].spans == ""
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0


def test_secrets_match_patterns_and_random_tokens(spark):
    texts = ["PassWord = 'abc12345', token:short", "AKIA" + "Q7" * 8 + " é " + "0a" * 16, None, "",
             "key kJ8sPq2LxV9bTz4RmW7nYc3HdF6gKa1Q end", "see my_long_variable_name_number_2_of_the_list",
             "ab12" * 9000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in leaked_secrets.find_secrets(docs).collect()}
    assert [found[i].spans for i in range(6)] == [
        "assign:0:20", "access:0:20,hex:23:55", "", "", "random:4:36", ""]
    assert (found[0].n_assign, found[1].n_access, found[6].n_hex) == (1, 1, 1)
    assert leaked_secrets.find_secrets(docs.limit(0)).count() == 0


def test_page_text_drops_templates_of_a_site(spark):
    notice = "<div><p>Join our readers today</p></div>"
    rows = [(i, f"https://a.example/{i}", f"<body><nav>menu</nav><article><h1>T{i} &amp; more</h1>{notice}"
             f"<p>Story <b>{i}</b>\n goes on for a while.<p>Second<br>part</article><footer>f") for i in range(12)]
    rows += [(50, None, None), (51, "x", ""), (52, "https://b.example/", f"<p>only {notice}"),
             (53, "https://b.example/2", "<script>1 < 2</p>"), (52, "https://b.example/", f"<p>only {notice}")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit(1))
    found = {r.page_id: r for r in page_text.extract_text(pages).collect()}
    assert found[3].text == "T3 & more\nStory 3 goes on for a while.\nSecond part"
    assert found[3].n_chars == len(found[3].text)
    assert [found[i].text for i in (50, 51, 52, 53)] == ["", "", "only\nJoin our readers today", ""]
    assert page_text.extract_text(pages.limit(0)).count() == 0


def test_page_text_drops_long_and_rare_templates_but_no_copied_article(spark):
    menu = f"<div><p>{'All our departments and offices. ' * 5}</p></div>"
    article = f"<div><p>{'One report that was saved again and again. ' * 3}</p></div>"
    html = [f"{menu}<p>Short {i}.</p>" for i in range(6)] + [f"{article}<p>End.</p>"] * 6 \
        + [f"<p>Page {i}</p>" for i in range(300)]
    pages = spark.createDataFrame([(i, f"https://a.example/{i}", h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string")
    found = {r.page_id: r.text for r in page_text.extract_text(pages).collect()}
    assert [found[i] for i in range(6)] == [f"Short {i}." for i in range(6)]
    assert all(found[i].startswith("One report") for i in range(6, 12))


def test_names_of_elements_never_hide_the_article():
    def blocks(source: str) -> list[str]:
        return page_text.read_page(source).blocks

    story = "<p>A story that goes on for quite a while.</p>"
    text = ["A story that goes on for quite a while."]
    for tag, name in (("div", "content has-sidebar"), ("main", "no-sidebar"), ("article", "post social"),
                      ("section", "related-work"), ("div", "sidebar"), ("span", "notice")):
        assert blocks(f'<{tag} class="{name}">{story}</{tag}><div id="site-footer">Imprint</div>') == text
    assert blocks(f'<div class="sidebar"><article>{story}</article></div><div>{"menu " * 50}</div>')[0] == text[0]
    for name in ("ad", "related-posts", "cookie-banner", "x comments"):
        assert blocks(f'<article>{story}<div class="{name}">Buy</div></article>') == text


def test_comments_and_notices_never_replace_the_story():
    story, talk = "<p>A short story.</p>", "<p>I have a lot to say about this. </p>" * 9   # made-up readers' comments
    for page in (f'<div>{story}</div><div class="comments">{talk}</div>',
                 f'<article>{story}<div class="comments">{talk}</div></article>',
                 f'<article>{story}</article><section id="cookie-banner">{talk}</section>',
                 f'<div>{story}</div><div class="comments"><article>{talk}</article></div>',
                 f'<div>{story}</div><article class="comment">{talk}</article>',
                 f'<div class="sidebar"><article>{story}</article></div><div class="comments">{talk}</div>',
                 f'<div class="has-sidebar">{story}</div><div class="login">{talk}</div>'):
        assert page_text.read_page(page).blocks == ["A short story."]


def test_fractions_and_superscripts_are_no_letters(spark, tables):
    docs, _ = tables
    mixed = docs.select("doc_id", "text", "lang").union(
        spark.createDataFrame([(-1, "½ ² ①", None), (-2, "½ Haus und Garten", None)], "doc_id long, text string, lang string"))
    found = {r.doc_id: r.lang_pred for r in languages.identify_languages(mixed).where("doc_id < 0").collect()}
    assert found[-1] == "und" != found[-2]


def test_texts_with_many_matches_take_time_in_proportion(spark):
    def seconds(find, text: str, n: int) -> float:
        docs = spark.createDataFrame([(1, text * n)], "doc_id long, text string")
        started = time.perf_counter()
        row = find(docs).first()
        assert row[1] + row[2] >= n
        return time.perf_counter() - started

    # Made-up addresses and passwords.
    for find, text in ((personal_data.find_personal_data, "host 10.20.30.40, "), (leaked_secrets.find_secrets, "token=abcd1234 ")):
        seconds(find, text, 100)
        assert seconds(find, text, 20_000) < 15 * seconds(find, text, 2_000) + 2


def test_contact_words_count_as_whole_words(spark):
    docs = spark.createDataFrame([(1, "The hotel 555-010-2233 basically"), (2, "tel 555-010-2233")], "doc_id long, text string")
    spans = personal_data._with_candidates(docs, "doc_id", "text").select(
        "doc_id", F.explode("loose").alias("span")).select("doc_id", personal_data._features(F.col("span"))[2].alias("near"))
    assert {r.doc_id: r.near for r in spans.collect()} == {1: False, 2: True}


def test_randomness_matches_a_direct_computation(spark):
    tokens = ["kJ8sPq2LxV9bTz4RmW7nYc3HdF6gKa1Q", "aaaaaaaaaabbbbbbbbbb1234567890", "abcdefghijklmnopqrstuvwxyz0123"]
    rows = spark.createDataFrame([(t,) for t in tokens], "t string").select(leaked_secrets.randomness(F.col("t")).alias("r")).collect()
    below = lambda z: 1 / (1 + np.exp(-1.5976 * z - 0.07056 * z ** 3))
    for token, (found,) in zip(tokens, rows):
        letters = next(a for p, a in leaked_secrets.ALPHABETS.items() if re.search(p, token))
        n, k = len(token), len(letters)
        places = np.array([letters.index(c) + 1 - (k + 1) / 2 for c in token])
        squares = sum(token.count(c) ** 2 for c in set(token))
        uniform = (k * squares / n - n - (k - 1)) / np.sqrt(2 * (k - 1) * (n - 1) / n)
        runs = ((places[1:] * places[:-1] < 0).sum() - (n - 1) / 2) / np.sqrt((n - 1) / 4)
        serial = (places[1:] * places[:-1]).sum() / ((k * k - 1) / 12) / np.sqrt(n - 1)
        p = min(below(-uniform), 2 * below(-abs(runs)), 2 * below(-abs(serial)))
        assert found.p_random == pytest.approx(min(1, 3 * p))
    assert rows[0][0].p_random > 0.05 > rows[1][0].p_random


def test_page_reading_keeps_pace_with_unclosed_markup():
    n = 20_000   # made-up pages; searching the rest of the page for each tag would take hours
    assert page_text.read_page("<p>Story</p>" + "<a" * n).blocks == ["Story", "<a" * n]
    assert page_text.read_page("<p>Story</p>" + "<a" * n + ">more").blocks == ["Story", "more"]
    assert page_text.read_page("<b>" * n + "Story" + "</i>" * n).blocks == ["Story"]
    assert page_text.read_page("<h1>a" * n).blocks == ["a"] * n
    assert page_text.read_page("<p>Story</p><!-- <p>hidden").blocks == ["Story"]
