"""Word splitting over UTF-8 bytes, shared by the text operators.

A word is a run of characters other than ASCII controls, blanks and
punctuation; ASCII capitals count as small letters. Bytes above 0x7F belong
to non-ASCII characters, so splitting bytes gives the same words as splitting
characters and costs no decoding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A
    else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80
    else 0x20
    for b in range(256))


def words(text: bytes | None) -> list[bytes]:
    """Lower-cased words of a UTF-8 text; none for null."""
    return text.translate(_WORD_BYTES).split() if text else []


def fold_of(doc_id: str = "doc_id", folds: int = 4) -> Column:
    """Stable fold of a document: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % folds


def lowest_hashes(wanted: int, rows: int) -> int:
    """A bound that the hashes of at least ``wanted`` of ``rows`` ids do not
    exceed, and those of a few times as many at most."""
    share = min(1.0, (3 * wanted + 50) / max(rows, 1))
    return min(2 ** 63 - 1, int(share * 2 ** 64) - 2 ** 63)


def filter_rows(docs: DataFrame, text_column: str,
                keep: Callable[[list[bytes | None]], Iterable[bool]]) -> DataFrame:
    """Rows of ``docs``, all columns unchanged, whose text ``keep`` accepts.

    ``keep`` receives the texts of one Arrow batch as UTF-8 bytes."""
    position = docs.columns.index(text_column)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(position).cast(pa.binary()).to_pylist()
            yield batch.filter(pa.array(list(keep(texts)), pa.bool_()))

    return docs.mapInArrow(kept, docs.schema)


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, usable: Column,
                   most: int) -> DataFrame:
    """(doc_id, text, label) of at most ``most`` labelled documents.

    ``usable`` selects rows of ``labels``. The sample is the same on every run:
    the rows whose ids hash lowest. Its bound makes it safe to broadcast, so
    the texts are only scanned."""
    known = labels.where(usable & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    distinct = known.agg(F.approx_count_distinct("doc_id", 0.02)).first()[0]
    chosen = (known.where(F.xxhash64("doc_id") <= lowest_hashes(most, distinct))
              .select("doc_id", F.col(label).cast("int").alias("label")).distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most))
    return (docs.select("doc_id", F.col("text").cast("binary").alias("text"))
            .join(F.broadcast(chosen), "doc_id"))
