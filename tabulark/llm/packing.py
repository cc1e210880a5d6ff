"""Pack documents into fixed-length training sequences by sums of squares.

Documents are encoded in place; only the lengths of their pieces move. Pieces
are dealt into groups of similar size, and within a group each piece goes
where the sum over all gaps of (open sequences with that gap) squared becomes
smallest. That keeps the open gaps diverse, so most later pieces find a gap
they fill exactly.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulark.llm.tokens import TokenIds

CAPACITY = 2048
GROUP_PIECES = 200_000
PIECE_SCHEMA = "doc_id {id}, piece int, start long, length long, ids_crc32 long"


def place(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; longest pieces first.

    Moving a sequence from gap g to gap g - s changes the sum of squares by
    2 * (open[g - s] - open[g] + 1). Full sequences do not count. Ties go to the
    smallest gap. A new sequence is opened only if the piece fits nowhere.
    """
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened = np.zeros(capacity + 1, np.int64)
    members: list[list[int]] = [[] for _ in range(capacity + 1)]
    made = 0
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        after = opened[:capacity + 1 - size].copy()
        after[0] = 0
        change = np.where(opened[size:] > 0, after - opened[size:], capacity * len(lengths) + 1)
        best = int(change.argmin())
        if opened[size + best] > 0:
            gap = size + best
            number = members[gap].pop()
            opened[gap] -= 1
        else:
            gap, number, made = capacity, made, made + 1
        sequence[i], offset[i] = number, capacity - gap
        if gap > size:
            members[gap - size].append(number)
            opened[gap - size] += 1
    return sequence, offset


def encoded_pieces(docs: DataFrame, tokenizer_json: str, id_column: str, text_column: str,
                   capacity: int) -> DataFrame:
    """One row per piece: documents longer than ``capacity`` are cut from the
    end, so only the first piece may be shorter. ``row`` numbers the pieces, so
    that those of repeated rows differ."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    chosen = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, made = TokenIds(shared.value), TaskContext.get().partitionId() << 40
        for batch in batches:
            source, rows = [], []
            for at, text in enumerate(batch.column(1).to_pylist()):
                ids = np.append(tokens.encode(text or ""), np.uint32(0)).astype("<u4", copy=False)
                total = len(ids)
                ends = range(total % capacity or capacity, total + 1, capacity)
                for piece, end in enumerate(ends):
                    start = max(0, end - capacity)
                    source.append(at)
                    rows.append((piece, start, end - start, zlib.crc32(ids[start:end])))
            columns = list(zip(*rows)) or [[]] * 4
            kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(source, pa.int64())),
                 *(pa.array(c, k) for c, k in zip(columns, kinds)),
                 pa.array(range(made, made + len(rows)), pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32", "row"])
            made += len(rows)

    return chosen.mapInArrow(cut, PIECE_SCHEMA.format(id=chosen.schema[0].dataType.simpleString()) + ", row long")


def pack_documents(docs: DataFrame, tokenizer_json: str, id_column: str = "doc_id",
                   text_column: str = "text", capacity: int = CAPACITY,
                   group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Where each piece of each document goes.

    A document is its token ids followed by one id 0; a null text counts as
    empty and is that single id. Columns: doc_id, piece, start (ids of the
    document before the piece), length, ids_crc32 (of the ids as little-endian
    32-bit integers), sequence_id, offset (place in the sequence, without
    gaps). Repeated rows are packed as separate documents; other columns are
    ignored. An empty table gives no rows.

    Groups hold about ``group_pieces`` pieces or fewer, which bounds a task's
    memory; each group leaves less than a handful of sequences unfilled. A text
    has no more tokens than bytes, which bounds its pieces before it is encoded.
    """
    bound = F.ceil((F.coalesce(F.octet_length(text_column), F.lit(0)) + 1) / capacity)
    groups = max(1, -(-(docs.agg(F.sum(bound)).first()[0] or 0) // group_pieces))
    pieces = (encoded_pieces(docs, tokenizer_json, id_column, text_column, capacity)
              .repartition(groups, F.xxhash64("row")).drop("row"))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = list(batches)
        if not held:
            return
        rows = pd.concat(held, ignore_index=True)
        rows = rows.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True],
                                ignore_index=True)
        sequence, rows["offset"] = place(rows["length"].to_numpy(), capacity)
        rows.insert(5, "sequence_id", sequence + (TaskContext.get().partitionId() << 40))
        yield rows

    return pieces.mapInPandas(pack, PIECE_SCHEMA.format(
        id=pieces.schema["doc_id"].dataType.simpleString()) + ", sequence_id long, offset long")
