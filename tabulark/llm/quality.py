"""Score the quality of texts with boosted trees over document statistics."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulark.llm import boosted_trees
from tabulark.llm.text import fold_of, labelled_texts, words

SAMPLE_TEXTS = 20_000  # labelled texts that the trees learn from
PREDICTED_FROM = 0.3
_SYMBOLS = tuple(b"!#$%&*|?.,;:<>/\\=_~^+-@\"'()[]{}")
STATISTICS = 18 + len(_SYMBOLS)


def document_statistics(text: bytes | None) -> np.ndarray:
    """Length, character shares, word lengths and repetition of a text; all
    zero for null and empty texts."""
    row = np.zeros(STATISTICS)
    if not text:
        return row
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    tokens, lines = words(text), [line for line in text.split(b"\n") if line.strip()]
    n, m = len(text), max(1, len(tokens))
    lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
    letters = max(1, counts[65:91].sum() + counts[97:123].sum())
    row[:18] = (
        np.log1p(n), np.log1p(len(tokens)), counts[65:91].sum() / letters, counts[48:58].sum() / n,
        counts[32] / n, counts[10] / n, counts[128:].sum() / n, counts[:9].sum() / n,
        lengths.mean() if tokens else 0, lengths.std() if tokens else 0,
        lengths.max(initial=0), len(set(tokens)) / m, len(set(tokens)) / np.sqrt(m),
        sum(a == b for a, b in zip(tokens, tokens[1:])) / m,
        len(set(zip(tokens, tokens[1:], tokens[2:]))) / max(1, len(tokens) - 2),
        len(set(lines)) / max(1, len(lines)), n / max(1, len(lines)),
        len(text.split()) / m)
    row[18:] = counts[list(_SYMBOLS)] / m
    return row


def _statistics_of(rows: DataFrame) -> DataFrame:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [document_statistics(t).tobytes() for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(held, pa.binary())],
                                             ["label", "row"])

    return rows.select("label", "text").mapInArrow(measure, "label int, row binary")


def score_quality(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0,
                  most: int = SAMPLE_TEXTS) -> DataFrame:
    """Probability that each document is of good quality.

    Columns: doc_id, held_out (whether its label was kept from learning),
    score (0 to 1), predicted (1 from ``PREDICTED_FROM`` on). ``labels`` holds
    doc_id and quality. At most ``most`` labelled texts are learnt from;
    without any, every score is 0.5. Null and empty texts are scored by their
    statistics, which are all zero; repeated rows are scored alike.
    """
    rows = _statistics_of(labelled_texts(docs, labels, "quality", fold_of(folds=folds) != held_out,
                                         most)).collect()
    rows.sort(key=lambda r: (bytes(r.row), r.label))
    model = None
    if rows:
        x = np.frombuffer(b"".join(bytes(r.row) for r in rows)).reshape(-1, STATISTICS)
        model = boosted_trees.fit(x, np.array([r.label for r in rows], float))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            x = np.array([document_statistics(t) for t in batch.column(2).to_pylist()])
            scores = (model.predict(x.reshape(-1, STATISTICS)) if model
                      else np.full(len(x), 0.5))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(scores, pa.float64()),
                 pa.array((scores >= PREDICTED_FROM).astype(np.int32))],
                ["doc_id", "held_out", "score", "predicted"])

    chosen = docs.select("doc_id", (fold_of(folds=folds) == held_out).alias("held_out"),
                         F.col("text").cast("binary"))
    return chosen.mapInArrow(judge, f"doc_id {chosen.schema[0].dataType.simpleString()}, "
                                    "held_out boolean, score double, predicted int")
