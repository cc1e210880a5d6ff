"""Language identification with error-correcting output codes.

Every language gets a codeword of bits. One linear classifier per bit, over
hashed character trigrams, predicts whether a text belongs to the languages
whose codeword has that bit set. Decoding compares the predictions with every
codeword: each bit costs its logistic loss, weighted by how reliable that bit
was in training, and the cheapest codeword wins. Single wrong bits are thereby
outvoted. A text whose two best codewords cost nearly the same is ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulark.llm.text import _WORD_BYTES, fold_of, lowest_hashes

FEATURES = 4096
SAMPLE_TEXTS = 4000       # labelled texts that the classifiers learn from, all languages together
EXHAUSTIVE_LANGUAGES = 6  # up to here every split of the languages is a bit
RANDOM_BITS = 48
AMBIGUOUS_BELOW = 0.6
UNKNOWN = "und"
_SEGMENT = 1 << 20


def trigram_profile(text: bytes) -> np.ndarray:
    """Unit vector of square-rooted counts of hashed byte trigrams."""
    blanked, counts = text.translate(_WORD_BYTES), np.zeros(FEATURES)
    for at in range(0, len(blanked), _SEGMENT):
        b = np.frombuffer(blanked[at:at + _SEGMENT + 2], np.uint8).astype(np.uint32)
        if len(b) > 2:
            code = (b[:-2] * np.uint32(0x9E3779B1) + b[1:-1] * np.uint32(0x85EBCA6B)
                    + b[2:] * np.uint32(0xC2B2AE35))
            counts += np.bincount(code >> np.uint32(20), minlength=FEATURES)
    norm = np.sqrt(counts.sum())
    return np.sqrt(counts) / norm if norm else counts


def codewords(languages: int) -> np.ndarray:
    """Codewords as rows of -1 and 1, one column per bit: all ways to split a
    few languages in two, or the random bits that keep many languages apart."""
    if languages <= EXHAUSTIVE_LANGUAGES:
        splits = range(1, max(2, 2 ** (languages - 1)))
        return np.array([[1 if s >> i & 1 else -1 for s in splits] for i in range(languages)])
    random = np.random.default_rng(7)
    drawn = [np.sign(random.random((languages, RANDOM_BITS)) - 0.5).astype(int) for _ in range(50)]
    return max(drawn, key=lambda code: -np.max(code @ code.T - 2 * RANDOM_BITS * np.eye(languages)))


@dataclass
class LanguageModel:
    """Linear bit classifiers with their codebook."""
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def costs(self, profiles: np.ndarray) -> np.ndarray:
        """Weighted loss of every codeword for every text."""
        margins = profiles @ self.weights[:-1] + self.weights[-1]
        return np.stack([np.logaddexp(0, -margins * code) @ self.reliability
                         for code in self.codes], axis=1)


def fit(profiles: np.ndarray, target: np.ndarray, languages: list[str],
        rounds: int = 100) -> LanguageModel:
    """Logistic regression for all bits at once by accelerated gradient steps."""
    codes = codewords(len(languages))
    wanted = codes[target].astype(np.float32)
    weights = np.zeros((FEATURES + 1, codes.shape[1]), np.float32)
    ahead = weights.copy()
    x = np.column_stack([profiles, np.ones(len(profiles), profiles.dtype)])
    for step in range(rounds):
        slope = -wanted / (1 + np.exp(np.clip(wanted * (x @ ahead), -50, 50)))
        new = ahead - np.float32(4) * (x.T @ slope / np.float32(len(x)) + np.float32(1e-5) * ahead)
        ahead = new + np.float32(step / (step + 3)) * (new - weights)
        weights = new
    right = ((x @ weights) * wanted > 0).mean(axis=0).clip(0.5, 0.999)
    reliability = np.log(right / (1 - right)) + 1e-6
    return LanguageModel(languages, codes, weights, reliability / reliability.sum() * len(reliability))


def learn_languages(docs: DataFrame, usable: Column, most: int = SAMPLE_TEXTS) -> LanguageModel | None:
    """Fit on at most ``most`` of the ``usable`` documents with a language,
    shared evenly between languages; None if there are none."""
    labelled = docs.where(usable & F.col("lang").isNotNull() & F.col("doc_id").isNotNull())
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return None
    quota = max(1, most // len(languages))
    # Few enough rows per language pass this bound to be ordered in one task.
    bound = F.create_map(*[F.lit(v) for lang, n in sizes.items() for v in (lang, lowest_hashes(quota, n))])
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (labelled.select("doc_id", "lang").where(F.xxhash64("doc_id") <= bound[F.col("lang")])
              .withColumn("place", F.row_number().over(order))
              .where(F.col("place") <= quota).select("doc_id").distinct())

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [trigram_profile(t or b"").astype(np.float16).tobytes()
                    for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(held, pa.binary())],
                                             ["lang", "profile"])

    rows = (labelled.join(F.broadcast(chosen), "doc_id")
            .select("lang", F.col("text").cast("binary"))
            .mapInArrow(profile, "lang string, profile binary").collect())
    rows.sort(key=lambda r: (r.lang, bytes(r.profile)))
    profiles = np.frombuffer(b"".join(bytes(r.profile) for r in rows), np.float16)
    return fit(profiles.reshape(-1, FEATURES).astype(np.float32),
               np.array([languages.index(r.lang) for r in rows]), languages)


def identify_languages(docs: DataFrame, folds: int = 4, held_out: int = 2,
                       most: int = SAMPLE_TEXTS) -> DataFrame:
    """Language of every document's text.

    Columns: doc_id, held_out (whether the document was kept from learning),
    lang_pred, score (probability of that language, 0 to 1), ambiguous. A text
    that is null or has no letter is "und" with score 0, as is every text if no
    document has a language to learn from. Ties go to the first language by
    name; repeated rows are judged alike.
    """
    model = learn_languages(docs, fold_of(folds=folds) != held_out, most)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            names, scores = [], []
            for text in batch.column(2).to_pylist():
                if not text or model is None or not any(map(str.isalpha, text)):
                    names.append(UNKNOWN), scores.append(0.0)
                    continue
                costs = model.costs(trigram_profile(text.encode())[None])[0]
                chances = np.exp(costs.min() - costs)
                names.append(model.languages[int(costs.argmin())])
                scores.append(float(1 / chances.sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(names, pa.string()),
                 pa.array(scores, pa.float64()), pa.array([s < AMBIGUOUS_BELOW for s in scores])],
                ["doc_id", "held_out", "lang_pred", "score", "ambiguous"])

    chosen = docs.select("doc_id", (fold_of(folds=folds) == held_out).alias("held_out"), "text")
    return chosen.mapInArrow(
        judge, f"doc_id {chosen.schema[0].dataType.simpleString()}, held_out boolean, "
               "lang_pred string, score double, ambiguous boolean")
