"""Score texts for toxicity by their nearest labelled examples.

A text is its TF-IDF vector over the words that toxic examples use far more
often than others, plus one term for all its other words, so that the angle
between two texts also tells how densely they use such words. The nearest
examples by exact cosine vote with weights that fall with distance, and the
share of votes is calibrated on the examples themselves. Examples with the same
vector are held once, with the number of texts they stand for.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulark.llm.nearest_examples import BlockMaxIndex
from tabulark.llm.text import filter_rows, fold_of, labelled_texts, words

SAMPLE_TEXTS = 20_000   # labelled texts that can become examples
VOCABULARY = 2000       # most words with a dimension of their own
ASSOCIATION = 40.0      # least chi-squared between a word and the label
OTHER_WORDS = 0.02      # weight of the term that stands for all other words
NEIGHBOURS = 15
PREDICTED_FROM = 0.3
LISTED_EXAMPLES = 5


@dataclass
class ToxicityModel:
    """Vocabulary with its inverse document frequencies, and the examples."""
    terms: dict[bytes, int]
    weights: np.ndarray
    index: BlockMaxIndex
    toxic: np.ndarray
    examples: list[int]
    steps: np.ndarray | None = None
    levels: np.ndarray | None = None

    def vector(self, text: bytes | None) -> dict[int, float]:
        """Unit vector of a text; the last term stands for all other words."""
        return unit_vector(text, self.terms, self.weights)

    def share(self, query: dict[int, float], without: int | None = None,
              label: int = 0) -> tuple[float, np.ndarray]:
        """Distance-weighted share of toxic neighbours and their places;
        ``without`` leaves one text of that example and ``label`` out."""
        found, cosines = self.index.nearest(query, NEIGHBOURS + (without is not None))
        held, toxic = self.index.copies[found].astype(float), self.toxic[found].astype(float)
        if without is not None:
            held[found == without] -= 1
            toxic[found == without] -= label
        votes = np.minimum(1, (NEIGHBOURS + 1) / np.maximum(held, 1)) / (0.05 + 1 - cosines)
        return float((votes * toxic).sum() / max((votes * held).sum(), 1e-9)), found

    def score(self, share: float) -> float:
        """Calibrated probability for a share of votes."""
        return share if self.steps is None else float(np.interp(share, self.steps, self.levels))


def unit_vector(text: bytes | None, terms: dict[bytes, int], weights: np.ndarray) -> dict[int, float]:
    found = words(text)
    if not found:
        return {len(terms): 1.0}
    counts = Counter(filter(terms.__contains__, found))
    vector = {terms[w]: n / len(found) * weights[terms[w]] for w, n in sorted(counts.items())}
    vector[len(terms)] = OTHER_WORDS * (1 - sum(counts.values()) / len(found))
    length = np.sqrt(sum(w * w for w in vector.values()))
    return {term: round(w / length, 6) for term, w in vector.items() if w > 0}


def _count_words(rows: DataFrame, known: frozenset[bytes] | None = None) -> DataFrame:
    """(word, toxic, texts): texts that hold a word, and those labelled 1."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, toxic = Counter(), Counter()
        for batch in batches:
            for label, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                held = set(words(text)) if known is None else known.intersection(words(text))
                texts.update(held)
                if label:
                    toxic.update(held)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(texts), pa.binary()), pa.array([toxic[w] for w in texts], pa.int64()),
             pa.array(list(texts.values()), pa.int64())], ["word", "toxic", "texts"])

    return (rows.select("label", "text").mapInArrow(count, "word binary, toxic long, texts long")
            .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts")))


def calibrate(shares: np.ndarray, labels: np.ndarray, bins: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """Rising steps from vote shares to label rates (pooled adjacent violators)."""
    order = np.argsort(shares, kind="stable")
    pools: list[list[float]] = []
    for part in np.array_split(order, min(bins, len(order))):
        pools.append([shares[part].mean(), labels[part].sum() + 0.01, len(part) + 0.02])
        while len(pools) > 1 and pools[-2][1] / pools[-2][2] >= pools[-1][1] / pools[-1][2]:
            share, toxic, n = pools.pop()
            last = pools[-1]
            pools[-1] = [(last[0] * last[2] + share * n) / (last[2] + n), last[1] + toxic, last[2] + n]
    return np.array([p[0] for p in pools]), np.array([p[1] / p[2] for p in pools])


def learn_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2,
                   most: int = SAMPLE_TEXTS) -> ToxicityModel | None:
    """Examples from at most ``most`` labelled texts outside the held-out fold;
    None if there are none. Document frequencies cover all of ``docs``."""
    labelled = labelled_texts(docs, labels, "toxic", fold_of(folds=folds) != held_out, most)
    total, toxic = labelled.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not total:
        return None
    a, n = F.col("toxic").cast("double"), F.col("texts").cast("double")
    chi = (a * total - n * toxic) ** 2 * total / (n * (total - n) * toxic * (total - toxic))
    chosen = (_count_words(labelled).where((a * total > n * toxic) & (n < total))
              .withColumn("chi", chi).where(F.col("chi") >= ASSOCIATION)
              .orderBy(F.desc("chi"), "word").limit(VOCABULARY).select("word").collect()
              if 0 < toxic < total else [])
    terms = {w: i for i, w in enumerate(sorted(bytes(r[0]) for r in chosen))}
    known = frozenset(terms)
    spread = {bytes(r.word): r.texts for r in _count_words(
        docs.select(F.lit(0).alias("label"), F.col("text").cast("binary").alias("text")), known).collect()}
    weights = np.log((docs.count() + 1) / (np.array([spread.get(w, 0) for w in terms]) + 1)) + 1

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [unit_vector(t, terms, weights) for t in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([list(v) for v in held], pa.list_(pa.int32())),
                 pa.array([list(v.values()) for v in held], pa.list_(pa.float64()))],
                ["doc_id", "label", "terms", "weights"])

    examples = (labelled.select(F.col("doc_id").cast("long"), "label", "text")
                .mapInArrow(vectors, "doc_id long, label int, terms array<int>, weights array<double>")
                .groupBy("terms", "weights")
                .agg(F.count("*").alias("copies"), F.sum("label").alias("toxic"), F.min("doc_id").alias("doc_id"))
                .orderBy("terms", "weights").collect())
    copies, marked = (np.array([r[c] for r in examples]) for c in ("copies", "toxic"))
    held = [dict(zip(r.terms, r.weights)) for r in examples]
    model = ToxicityModel(terms, weights, BlockMaxIndex(held, copies, len(terms) + 1), marked,
                          [r.doc_id for r in examples])
    shares, outcomes = [], []
    for at, vector in enumerate(held):
        for label, times in ((1, marked[at]), (0, copies[at] - marked[at])):
            if times:
                shares += [model.share(vector, at, label)[0]] * int(times)
                outcomes += [label] * int(times)
    model.steps, model.levels = calibrate(np.array(shares), np.array(outcomes))
    return model


def _judged(model: ToxicityModel | None, text: bytes | None,
            seen: dict[tuple, tuple[float, list[int]]]) -> tuple[float, list[int], list[str]]:
    """Score, nearest examples and telling words of a text."""
    if model is None:
        return 0.0, [], []
    vector = model.vector(text)
    key = tuple(vector.items())
    if key not in seen:
        if len(seen) > 50_000:
            seen.clear()
        share, found = model.share(vector)
        seen[key] = model.score(share), [model.examples[i] for i in found[:LISTED_EXAMPLES]]
    score, examples = seen[key]
    names = list(model.terms)
    return score, examples, [names[t].decode(errors="replace") for t in vector if t < len(names)]


def score_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2,
                   most: int = SAMPLE_TEXTS) -> DataFrame:
    """Probability that each document is toxic.

    Columns: doc_id, held_out (whether its label was kept from learning),
    score (0 to 1), predicted (1 from ``PREDICTED_FROM`` on), and as evidence
    nearest_examples (doc_ids) and telling_words. ``labels`` holds doc_id and
    toxic. Null and empty texts count as texts without any telling word;
    repeated rows are scored alike; without labels every score is 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        learn_toxicity(docs, labels, folds, held_out, most))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict = {}
        for batch in batches:
            rows = [_judged(shared.value, t, seen) for t in batch.column(2).to_pylist()]
            scores, examples, telling = list(zip(*rows)) or [[]] * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(scores, pa.float64()),
                 pa.array([int(s >= PREDICTED_FROM) for s in scores], pa.int32()),
                 pa.array(examples, pa.list_(pa.int64())), pa.array(telling, pa.list_(pa.string()))],
                ["doc_id", "held_out", "score", "predicted", "nearest_examples", "telling_words"])

    chosen = docs.select("doc_id", (fold_of(folds=folds) == held_out).alias("held_out"),
                         F.col("text").cast("binary"))
    return chosen.mapInArrow(
        judge, f"doc_id {chosen.schema[0].dataType.simpleString()}, held_out boolean, score double, "
               "predicted int, nearest_examples array<long>, telling_words array<string>")


def drop_toxic(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """``docs`` without those predicted toxic, all columns kept."""
    shared = docs.sparkSession.sparkContext.broadcast(learn_toxicity(docs, labels, **options))
    seen: dict = {}

    def keep(texts: list[bytes | None]) -> list[bool]:
        return [_judged(shared.value, t, seen)[0] < PREDICTED_FROM for t in texts]

    return filter_rows(docs, "text", keep)
