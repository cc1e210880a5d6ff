"""Find benchmark passages inside documents by a prefix-filtered set join.

A benchmark item is cut into windows of 13 consecutive words. A document can
only contain a window if it contains the window's rarest word, so that word is
the window's join prefix: one look-up per document word finds the candidate
windows. Position and length then fix where the window would have to lie, and
an exact comparison of the words there decides.

How rare a word is gets counted over all documents. The benchmark is processed
in blocks of a fixed number of windows: each block is broadcast, searched for in
all documents and released before the next one, so the driver and each executor
hold one bounded index at a time however large the benchmark is. The places
found are written to the shared folder and combined per text.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulark.llm.text import words
from tabulark.session import new_work_dir

WINDOW = 13
BLOCK_WINDOWS = 200_000
HITS = "text_key binary, n_words long, places array<int>, items array<string>"


@dataclass
class WindowIndex:
    """Windows with their items, and the places each rarest word can take."""
    windows: dict[tuple[bytes, ...], frozenset[str]]
    places: dict[bytes, tuple[tuple[int, int], ...]]


def _window_blocks(benchmark: DataFrame, item_column: str, text_column: str, size: int,
                   most: int) -> Iterator[dict[tuple[bytes, ...], set[str]]]:
    """Distinct windows with their item ids, at most ``most`` per block."""
    block: dict[tuple[bytes, ...], set[str]] = {}
    rows = benchmark.select(F.col(item_column).cast("string"),
                            F.col(text_column).cast("binary")).toLocalIterator()
    for item, text in rows:
        item_words = words(bytes(text)) if text else []
        for start in range(max(1, len(item_words) - size + 1) if item_words else 0):
            items = block.setdefault(tuple(item_words[start:start + size]), set())
            if item is not None:
                items.add(item)
            if len(block) >= most:
                yield block
                block = {}
    if block:
        yield block


def _word_counts(docs: DataFrame, text_column: str, vocabulary: Broadcast) -> dict[bytes, int]:
    """How often each word of the vocabulary occurs in all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, found = vocabulary.value, Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                found.update(filter(known.__contains__, words(text)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())],
            ["word", "n"])

    counts = (docs.select(F.col(text_column).cast("binary"))
              .mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n")))
    return {bytes(word): n for word, n in counts.collect()}


def _index(docs: DataFrame, text_column: str,
           block: dict[tuple[bytes, ...], set[str]]) -> WindowIndex:
    """Index of a block of windows by the word of each that is rarest in ``docs``."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(frozenset(w for key in block for w in key))
    counts = _word_counts(docs, text_column, vocabulary)
    vocabulary.unpersist()
    places: dict[bytes, set[tuple[int, int]]] = {}
    for key in block:
        offset = min(range(len(key)), key=lambda i: (counts.get(key[i], 0), key[i], i))
        places.setdefault(key[offset], set()).add((offset, len(key)))
    return WindowIndex({key: frozenset(items) for key, items in block.items()},
                       {word: tuple(sorted(at)) for word, at in places.items()})


def overlap(doc_words: list[bytes], index: WindowIndex) -> tuple[set[int], set[str]]:
    """Places of the words inside occurring windows, and the items these belong to."""
    inside: set[int] = set()
    items: set[str] = set()
    if index.places.keys().isdisjoint(doc_words):
        return inside, items
    for at, word in enumerate(doc_words):
        for offset, length in index.places.get(word, ()):
            start = at - offset
            if start < 0 or start + length > len(doc_words):
                continue
            found = index.windows.get(tuple(doc_words[start:start + length]))
            if found is not None:
                items |= found
                inside.update(range(start, start + length))
    return inside, items


def _text_key(text_column: str) -> Column:
    return F.unhex(F.sha2(F.col(text_column).cast("binary"), 256))


def _hits(docs: DataFrame, benchmark: DataFrame, text_column: str = "text",
          item_column: str = "item_id", item_text_column: str = "text", window: int = WINDOW,
          block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """One row per distinct text that holds a window: its key, words, sorted
    places inside windows and sorted items.

    Items without words have no window. An item shorter than a window is one
    window. Items with a null id mark words but are not listed."""
    spark, work = docs.sparkSession, new_work_dir(docs.sparkSession, "benchmark-overlap")
    texts = docs.select(_text_key(text_column).alias("text_key"), F.col(text_column).cast("binary"))
    spark.createDataFrame([], HITS).write.parquet(work)
    for block in _window_blocks(benchmark, item_column, item_text_column, window, block_windows):
        shared = spark.sparkContext.broadcast(_index(docs, text_column, block))

        def search(batches: Iterator[pa.RecordBatch], shared: Broadcast = shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = []
                for key, text in zip(batch.column(0), batch.column(1).to_pylist()):
                    doc_words = words(text)
                    inside, items = overlap(doc_words, shared.value)
                    if inside:
                        rows.append((key.as_py(), len(doc_words), sorted(inside), sorted(items)))
                columns = list(zip(*rows)) or [[]] * 4
                kinds = (pa.binary(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.string()))
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                                 ["text_key", "n_words", "places", "items"])

        texts.mapInArrow(search, HITS).write.mode("append").parquet(work)
        shared.unpersist()
    # Copies of a text found the same places, so the sets stay as small as one text needs.
    return (spark.read.schema(HITS).parquet(work).groupBy("text_key", "n_words")
            .agg(*[F.array_sort(F.array_distinct(F.flatten(F.collect_set(c)))).alias(c)
                   for c in ("places", "items")]))


def is_contaminated(n_words: Column, n_hit: Column) -> Column:
    """At least a twentieth of the words lie in benchmark windows."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def measure_overlap(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
                    text_column: str = "text", **index_options) -> DataFrame:
    """Benchmark overlap of every document.

    Columns: doc_id, n_words, n_hit (words inside occurring windows), n_items,
    items_sha256 (of the sorted, comma-joined item ids), contaminated. Null
    and empty texts have no words and no overlap. Repeated rows are measured
    alike; other columns are ignored.
    """
    hits = _hits(docs, benchmark, text_column, **index_options).select(
        "text_key", F.size("places").cast("long").alias("hit"), "items")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words = pa.array([len(words(t)) for t in batch.column(2).to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), n_words],
                                             ["doc_id", "text_key", "n_words"])

    chosen = docs.select(F.col(id_column).alias("doc_id"), _text_key(text_column).alias("text_key"),
                         F.col(text_column).cast("binary"))
    counted = chosen.mapInArrow(
        count, f"doc_id {chosen.schema[0].dataType.simpleString()}, text_key binary, n_words long")
    n_hit, items = F.coalesce("hit", F.lit(0).cast("long")), F.coalesce("items", F.array().cast("array<string>"))
    return counted.join(hits, "text_key", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        is_contaminated(F.col("n_words"), n_hit).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_column: str = "text",
                      **index_options) -> DataFrame:
    """``docs`` without the contaminated documents, all columns kept."""
    spoilt = (_hits(docs, benchmark, text_column, **index_options)
              .where(is_contaminated(F.col("n_words"), F.size("places"))).select("text_key"))
    return docs.join(spoilt, _text_key(text_column) == spoilt["text_key"], "left_anti")
