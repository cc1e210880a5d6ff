"""Find the best documents for a set of queries by their words, without an
index of the documents.

The search runs in reverse. The words of the queries (items) form the inverted
index, which is small enough to broadcast; documents stream past it, each
touches only the items that share a word with it, and every task keeps a heap
of the best documents per item. The heaps are merged at the end. Two passes
over the documents suffice: one counts how many documents hold each word of the
items, the other scores.

Scores weigh rare words higher, let repeats of a word count less and less, and
make up for the length of a document (BM25). They are computed in whole
numbers, so equal documents have equal scores on every machine.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulark.llm.text import words
from tabulark.operators.running import running_totals

TOP = 10
BLOCK_BYTES = 8 << 20  # text of the items that one broadcast index holds
ITEM_BYTES = 1 << 10   # what an item costs besides its text
SALTS = 64             # groups in which heaps are merged first
DOCUMENTS, LENGTH = -1, -2  # rows of the word counts that describe all documents
NO_ID = -(1 << 63)


class ItemIndex:
    """Inverted index of the words of some texts: per word, the numbers of the
    texts that hold it and how often."""

    def __init__(self, texts: Sequence[bytes | None]):
        found: dict[bytes, list[tuple[int, int]]] = {}
        for item, text in enumerate(texts):
            for word, times in Counter(words(text)).items():
                found.setdefault(word, []).append((item, times))
        self.size = len(texts)
        self.number = {word: n for n, word in enumerate(found)}
        self.words = frozenset(found)
        postings = np.array([p for held in found.values() for p in held], np.int64).reshape(-1, 2)
        self.items, self.times = postings.T.copy()
        self.begins = np.cumsum([0, *map(len, found.values())])
        self.weights = np.zeros(len(found), np.int64)

    def weigh(self, held_by: dict[int, int], documents: int) -> None:
        """Set the weight of every word from the number of documents with it."""
        for n in range(len(self.weights)):
            share = (2 * documents + 2) / (2 * held_by.get(n, 0) + 1)
            self.weights[n] = math.floor(1000 * math.log(share))

    def scores(self, counts: dict[bytes, int], long: int) -> np.ndarray:
        """Score of a document for every item. ``long`` is 8 times its length
        factor, 100 for a document of average length."""
        shared = self.words.intersection(counts)
        numbers = np.fromiter((self.number[w] for w in shared), np.int64, len(shared))
        often = np.fromiter((counts[w] for w in shared), np.int64, len(shared))
        parts = self.weights[numbers] * (1_000_000_000 * often // (1000 * often + long))
        first, held = self.begins[numbers], self.begins[numbers + 1] - self.begins[numbers]
        place = np.arange(held.sum()) + np.repeat(first - np.cumsum(held) + held, held)
        total = np.zeros(self.size, np.int64)
        np.add.at(total, self.items[place], np.repeat(parts, held) * self.times[place])
        return total


def _counted(docs: DataFrame, index) -> dict[int, int]:
    """Documents with each word of the index, documents with any word, and
    words of all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total = index.value, Counter()
        for batch in batches:
            for text in batch.column(1).to_pylist():
                if found := words(text):
                    total[DOCUMENTS] += 1
                    total[LENGTH] += len(found)
                    total.update(map(known.number.get, known.words.intersection(found)))
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int64()),
                                          pa.array(list(total.values()), pa.int64())], ["word", "n"])

    rows = docs.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {r.word: r.n for r in rows.collect()}


def _task_heaps(docs: DataFrame, index, documents: int, length: int, top: int) -> DataFrame:
    """The best documents of every task for every item of the index."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = index.value
        heaps: list[list[tuple[int, int]]] = [[] for _ in range(known.size)]
        least = np.ones(known.size, np.int64)  # lowest score that can enter a heap
        for batch in batches:
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                found = words(text)
                factor = 25 + 75 * len(found) * documents // max(length, 1)
                scores = known.scores(Counter(found), 8 * factor)
                entry = NO_ID if doc_id is None else -doc_id
                for item in np.flatnonzero(scores >= least):
                    heap = heaps[item]
                    if len(heap) < top:
                        heapq.heappush(heap, (int(scores[item]), entry))
                    else:
                        heapq.heappushpop(heap, (int(scores[item]), entry))
                    if len(heap) == top:
                        least[item] = heap[0][0]
        kept = [(item, None if entry == NO_ID else -entry, score)
                for item, heap in enumerate(heaps) for score, entry in heap]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int64()) for c in (zip(*kept) if kept else ([],) * 3)],
            ["item", "doc_id", "score"])

    return docs.mapInArrow(search, "item long, doc_id long, score long")


def _best(found: DataFrame, top: int, *keys: Column) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def search_documents(docs: DataFrame, items: DataFrame, doc_column: str = "doc_id",
                     item_column: str = "item_id", text_column: str = "text", top: int = TOP,
                     block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``top`` highest-scoring of all documents for each item: item_id,
    rank (from 1), doc_id, score.

    Only documents that share a word with the item and score above 0 are
    returned; equal scores rank by ascending doc_id, null last. Null, empty and
    wordless texts match nothing. Repeated documents each take a rank. Repeated
    items count once; different texts under one item_id are searched one by
    one. Other columns are ignored. Either table may be empty.

    Items beyond ``block_bytes`` of text are searched block by block, with two
    passes over the documents each, so the broadcast index stays that small.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(doc_column).cast("long").alias("doc_id"),
                        F.col(text_column).cast("binary").alias("text"))
    sized = (items.select(F.col(item_column).alias("item_id"), F.col(text_column).alias("text"))
             .where(F.col("text").isNotNull()).distinct()
             .withColumn("size", F.octet_length("text") + ITEM_BYTES))
    placed = running_totals(sized, [], [F.col("item_id"), F.col("text")], ["size"], ["end"]) \
        .withColumn("block", F.floor((F.col("end") - F.col("size")) / block_bytes))
    id_type = sized.schema["item_id"].dataType.simpleString()
    result = spark.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")
    for (block,) in placed.select("block").distinct().collect():
        rows = placed.where(F.col("block") == block).select("item_id", "text").collect()
        index = ItemIndex([r.text.encode() for r in rows])
        counts = _counted(texts, spark.sparkContext.broadcast(index))
        documents, length = counts.get(DOCUMENTS, 0), counts.get(LENGTH, 0)
        index.weigh(counts, documents)
        heaps = _task_heaps(texts, spark.sparkContext.broadcast(index), documents, length, top)
        salt = F.pmod(F.xxhash64("doc_id"), F.lit(SALTS))
        best = _best(_best(heaps, top, F.col("item"), salt), top, F.col("item"))
        names = spark.createDataFrame([(n, r.item_id) for n, r in enumerate(rows)], f"item long, item_id {id_type}")
        result = result.union(best.join(names, "item").select("item_id", "rank", "doc_id", "score"))
    return result
