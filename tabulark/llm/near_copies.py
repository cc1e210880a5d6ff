"""Find near copies by a chosen-path join over word shingles.

A document is the set of its five-word shingles. Minhashing turns the set into
tokens (function number, smallest hash), which two documents share with the
probability of their Jaccard similarity. Each run splits the corpus by one
such token; buckets that stay large split again by the next token of the path,
and small ones are compared pair by pair on short sketches. Eight runs on
different paths find a pair of similarity 0.8 with a probability of over 0.99
even when its bucket splits three times. Every further token would lose pairs,
so a bucket that is still large after three is compared as a whole, block
against block.

Pairs that pass on the sketches are then decided on the whole shingle sets.
Documents with equal sets are one node throughout.

In a bucket of many mutual near copies, writing down every pair would grow
with its square. There each document keeps its closest partners and the links
of a maximum spanning forest. Sketches only estimate, so some of these fail on
the whole sets while a link that was not written down holds. Wherever failed
links leave documents apart, all of them are compared on the whole sets, block
against block, and joined by the links found there.

The links inside each class are counted in the same way, so every document gets
its full number without a list of pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulark.llm.components import connected_components
from tabulark.llm.shingles import mix, shingle_set
from tabulark.session import use_shared_checkpoints

SIMILARITY = 0.8
RUNS, DEPTH = 8, 3
SKETCH = 96          # minhash functions; a sketch keeps one byte of each
SLACK = 0.12         # three standard deviations of the sketches' estimate
BUCKET = 256         # largest bucket that no further token splits
BLOCK_SKETCHES = 2048  # what one side of a comparison of sketches holds
ALL_PAIRS = 12       # largest bucket that writes down every pair
CLOSEST = 3
SALTS = 16           # tasks that share the rows of one bucket when its size is looked up
BLOCK_SETS, BLOCK_SHINGLES = 512, 2_000_000  # what one side of a comparison of blocks holds

_MULTIPLIERS = np.random.default_rng(805).integers(1, 2 ** 63, SKETCH, np.uint64) * np.uint64(2) \
    + np.uint64(1)


def minhashes(shingles: np.ndarray) -> np.ndarray:
    """Smallest hash of the set under each function."""
    lowest = np.full(SKETCH, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 2048):
        block = shingles[at:at + 2048, None] * _MULTIPLIERS
        np.minimum(lowest, block.min(axis=0), out=lowest)
    return lowest


def paths(lowest: np.ndarray) -> np.ndarray:
    """Per run, the hashes of its first one, two and three tokens."""
    tokens = mix(lowest[:RUNS * DEPTH].reshape(RUNS, DEPTH)
                 + np.arange(RUNS * DEPTH, dtype=np.uint64).reshape(RUNS, DEPTH))
    for depth in range(1, DEPTH):
        tokens[:, depth] = mix(tokens[:, depth] + tokens[:, depth - 1] * np.uint64(3))
    return tokens.view(np.int64)


def _signed(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Per row: id, digest of its shingle set (null without words), the set's
    size, sketch and paths."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, sizes, sketches, all_paths = [], [], [], []
            for text in batch.column(1).to_pylist():
                shingles = shingle_set(text)
                sizes.append(len(shingles))
                if not len(shingles):
                    digests.append(None), sketches.append(None), all_paths.append(None)
                    continue
                lowest = minhashes(shingles)
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                sketches.append((lowest & np.uint64(255)).astype(np.uint8).tobytes())
                all_paths.append(paths(lowest).ravel())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(sizes, pa.int64()), pa.array(sketches, pa.binary()), pa.array(all_paths, pa.list_(pa.int64()))],
                ["doc_id", "digest", "size", "sketch", "paths"])

    return docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("binary")) \
        .mapInArrow(sign, "doc_id long, digest binary, size long, sketch binary, paths array<long>")


def _buckets(nodes: DataFrame) -> DataFrame:
    """(bucket, node) for all buckets of two nodes or more. One that stays large
    is dealt into parts, and every two parts share a bucket."""
    places = nodes.select("node", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(RUNS - 1)), lambda r: F.slice("paths", r * DEPTH + 1, DEPTH)))
        .alias("run", "path"))
    done = []
    for depth in range(DEPTH):
        keyed = places.select("node", "run", "path", F.col("path")[depth].alias("bucket"))
        sizes = (keyed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
                 .withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long")))))
        sized = (keyed.withColumn("salt", F.pmod(F.xxhash64("node"), F.lit(SALTS).cast("long")))
                 .join(sizes, ["bucket", "salt"]).drop("salt").checkpoint())
        done.append(sized.where(F.col("n") <= BUCKET).select("bucket", "node"))
        places = sized.where(F.col("n") > BUCKET)
    whole = (places.withColumn("parts", F.ceil(F.col("n") / BLOCK_SKETCHES))
             .withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
             .where("part <> other or parts = 1"))
    done.append(whole.select(
        F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other")).alias("bucket"), "node"))
    buckets = done[0]
    for more in done[1:]:
        buckets = buckets.union(more)
    return buckets


def _likeness(sketches: np.ndarray, row: int) -> np.ndarray:
    """Share of equal sketch values of every row with ``row``, 0 for itself."""
    # Eight values are added at a time, then the eight sums by one multiplication.
    equal = (sketches == sketches[row]).view(np.uint64).sum(axis=1)
    alike = (equal * np.uint64(0x0101010101010101) >> np.uint64(56)) / SKETCH
    alike[row] = 0
    return alike


def bucket_links(sketches: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i, j) of a bucket's rows to keep: all whose estimated similarity
    reaches ``least`` or, in a large bucket, each row's closest partners and a
    maximum spanning forest."""
    size = len(sketches)
    if size <= ALL_PAIRS:
        alike = np.stack([(sketches == row).mean(axis=1) for row in sketches])
        return np.nonzero(np.triu(alike >= least, 1))
    left, right = [], []
    best, parent = np.zeros(size), np.zeros(size, np.int64)
    for _ in range(size):
        new = int(best.argmax())
        alike = _likeness(sketches, new)
        closest = np.argpartition(-alike, CLOSEST)[:CLOSEST]
        left.append(np.full(CLOSEST + 1, new)), right.append(np.append(closest, parent[new]))
        nearer = (alike > best) & (best >= 0)
        best[nearer], parent[nearer] = alike[nearer], new
        best[new] = -1
    a, b = np.concatenate(left), np.concatenate(right)
    kept = (a != b) & ((sketches[a] == sketches[b]).mean(axis=1) >= least)
    return a[kept], b[kept]


def _candidates(buckets: DataFrame, nodes: DataFrame, similarity: float) -> DataFrame:
    """Distinct pairs (a, b) that the sketches of a shared bucket suggest."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None

        def links(rows: pa.Table, last: bool) -> tuple[pa.RecordBatch, pa.Table | None]:
            bucket, node = rows["bucket"].to_numpy(), rows["node"].to_numpy()
            cuts = np.flatnonzero(np.diff(bucket)) + 1
            ends = np.append(cuts, len(bucket)) if last else cuts
            sketches = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint8).reshape(-1, SKETCH)
            a, b, start = [], [], 0
            for end in ends:
                if end - start > 1:
                    i, j = bucket_links(sketches[start:end], similarity - SLACK)
                    a.append(node[start + i]), b.append(node[start + j])
                start = end
            a, b = (np.concatenate(x) if x else np.empty(0, np.int64) for x in (a, b))
            return (pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))],
                                               ["a", "b"]),
                    rows.slice(start) if start < len(bucket) else None)

        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if held is None else pa.concat_tables([held, rows])
            found, held = links(rows, last=False)
            yield found
        if held is not None:
            yield links(held, last=True)[0]

    return (buckets.join(nodes.select("node", "sketch"), "node").select("bucket", "node", "sketch")
            .repartition("bucket").sortWithinPartitions("bucket", "node")
            .mapInArrow(compare, "a long, b long").distinct())


def _shingle_sets(pairs: DataFrame, docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Whole shingle sets, as sorted 32-bit hashes, of all nodes in ``pairs``."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [np.unique((shingle_set(t) >> np.uint64(32)).astype(np.uint32)).tobytes()
                    for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(held, pa.binary())],
                                             ["node", "shingles"])

    ids = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return (docs.select(F.col(id_column).cast("long").alias("node"),
                        F.col(text_column).cast("binary").alias("text"))
            .join(ids, "node", "left_semi").mapInArrow(sets, "node long, shingles binary"))


def _verified(pairs: DataFrame, shingles: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose whole shingle sets reach the similarity."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), np.uint32) for v in (x, y))
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(common >= similarity * (len(x) + len(y) - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(shingles.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
            .join(shingles.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b")
            .select("a", "b", "x", "y").mapInArrow(judge, "a long, b long"))


def common_shingles(left: list[np.ndarray], right: list[np.ndarray], step: int = 4096) -> np.ndarray:
    """Number of shingles that each set of ``left`` shares with each of ``right``."""
    sets = left + right
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, place, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, place = owner[held[place] > 1], place[held[place] > 1]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], np.unique(place[order], return_inverse=True)[1]
    common = np.zeros((len(left), len(right)))
    for first in range(0, int(place.max(initial=-1)) + 1, step):
        start, end = np.searchsorted(place, (first, first + step))
        holds = np.zeros((len(sets), step), np.float32)
        holds[owner[start:end], place[start:end] - first] = 1
        common += holds[:len(left)] @ holds[len(left):].T
    return common


def spanning_links(linked: np.ndarray) -> tuple[list[int], list[int]]:
    """Links (i, j) of a symmetric matrix that join the same rows as all of them do."""
    left, a, b = np.ones(len(linked), bool), [], []
    for first in range(len(linked)):
        reached = [first] if left[first] else []
        left[first] = False
        while reached:
            at = reached.pop()
            new = np.flatnonzero(linked[at] & left).tolist()
            left[new] = False
            a += [at] * len(new)
            b += new
            reached += new
    return a, b


def _compared(nodes: DataFrame, roots: DataFrame, shingles: DataFrame, similarity: float,
              result: Callable[..., pa.Table], schema: str) -> DataFrame:
    """Compare all nodes of each class on their whole shingle sets.

    A class is dealt into blocks of bounded size and every two blocks meet in
    one group of rows, which gives back ``result(linked, nodes, copies, same)``:
    who of the first block links to whom of the second, the nodes of both with
    their numbers of rows, and whether both are the same block."""
    def meet(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        held: dict[int, tuple[bytes, int, int]] = {}
        for node, part, copies, shingles in zip(*(rows[c].to_pylist() for c in
                                                  ("node", "part", "copies", "shingles"))):
            held[node] = max(held.get(node, (b"", 0, 0)), (shingles, part, copies))
        sides = [[n for n, (_, part, _) in held.items() if part == side.as_py()] for side in key[1:]]
        sets = [[np.frombuffer(held[n][0], np.uint32) for n in side] for side in sides]
        copies = [np.array([held[n][2] for n in side], np.int64) for side in sides]
        common = common_shingles(*sets) if all(sides) else np.zeros(tuple(map(len, sides)))
        sizes = [np.array([len(s) for s in side]) for side in sets]
        linked = common >= similarity * (sizes[0][:, None] + sizes[1][None] - common)
        if key[1] == key[2]:
            np.fill_diagonal(linked, False)
        return result(linked, sides, copies, key[1] == key[2])

    members = (roots.union(roots.select("root", "root").distinct())
               .join(nodes.groupBy("node").agg(F.sum("copies").alias("copies"), F.max("size").alias("size")),
                     "node"))
    parts = members.groupBy("root").agg(
        F.ceil(F.count("*") / BLOCK_SETS + F.sum("size") / BLOCK_SHINGLES).alias("parts"))
    dealt = (members.join(parts, "root")
             .select("root", "node", "copies", "parts", F.pmod(F.xxhash64("node"), "parts").alias("part")))
    return (dealt.join(shingles, "node")
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
            .select("root", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                    "node", "part", "copies", "shingles")
            .groupBy("root", "low", "high").applyInArrow(meet, schema))


def _partner_counts(nodes: DataFrame, roots: DataFrame, shingles: DataFrame,
                    similarity: float) -> DataFrame:
    """(node, partners): rows of other nodes of its class that reach the similarity."""
    def count(linked: np.ndarray, sides: list[list[int]], copies: list[np.ndarray], same: bool) -> pa.Table:
        if same:
            return pa.table({"node": pa.array(sides[0], pa.int64()), "partners": linked @ copies[0]})
        return pa.table({"node": pa.array(sides[0] + sides[1], pa.int64()),
                         "partners": np.concatenate([linked @ copies[1], copies[0] @ linked])})

    return (_compared(nodes, roots, shingles, similarity, count, "node long, partners long")
            .groupBy("node").agg(F.sum("partners").alias("partners")))


def _classes(nodes: DataFrame, pairs: DataFrame, shingles: DataFrame, similarity: float) -> DataFrame:
    """(node, root) of all nodes linked to a smaller one, directly or over others.

    ``pairs`` join all nodes that may be linked. Where they fail on the whole
    sets and leave more than two nodes apart, all nodes they join are compared."""
    def join(linked: np.ndarray, sides: list[list[int]], copies: list[np.ndarray], same: bool) -> pa.Table:
        if not same:
            square = np.zeros((sum(linked.shape),) * 2, bool)
            square[:len(linked), len(linked):] = linked
            linked = square | square.T
        a, b = spanning_links(linked)
        held = np.array(sides[0] if same else sides[0] + sides[1], np.int64)
        return pa.table({"a": held[a], "b": held[b]})

    roots = connected_components(_verified(pairs, shingles, similarity))
    apart = pairs
    for end in ("a", "b"):
        apart = (apart.join(roots.select(F.col("node").alias(end), F.col("root").alias("to")), end, "left")
                 .withColumn(end, F.coalesce("to", end)).drop("to"))
    groups = connected_components(apart.where("a <> b"))
    groups = groups.union(groups.select("root", "root").distinct())
    members = (groups.union(roots.join(groups.select(F.col("node").alias("root"), F.col("root").alias("group")), "root")
                            .select("node", "group"))
               .where("node <> root"))
    unsure = members.join(members.groupBy("root").count().where("count > 1"), "root", "left_semi") \
        .select("node", "root")
    found = _compared(nodes, unsure, shingles, similarity, join, "a long, b long")
    return connected_components(found.union(roots.select("node", "root")))


def near_copy_classes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      similarity: float = SIMILARITY) -> DataFrame:
    """Class of near copies of every row of ``docs``.

    Columns: doc_id, class_id (smallest doc_id linked to it, directly or over
    others; its own if none), n_links (rows of its class that reach the
    similarity with it, equal shingle sets included). Texts without words, null ones included, link to nothing. Rows
    sharing an id are one document. Rows with a null id form no class of their
    own: they take that of an equal text, or null. Other columns are ignored.
    """
    use_shared_checkpoints(docs.sparkSession)
    signed = _signed(docs, id_column, text_column).checkpoint()
    nodes = (signed.where("digest is not null").groupBy("digest")
             .agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"),
                  F.first("size").alias("size"), F.first("sketch").alias("sketch"),
                  F.first("paths").alias("paths"))
             .where("node is not null").checkpoint())
    pairs = _candidates(_buckets(nodes), nodes, similarity).where("a <> b").checkpoint()
    shingles = _shingle_sets(pairs, docs, id_column, text_column).checkpoint()
    roots = _classes(nodes, pairs, shingles, similarity)
    partners = _partner_counts(nodes, roots, shingles, similarity)
    known = (nodes.select("digest", "node", "copies")
             .join(roots, "node", "left").join(partners, "node", "left")
             .select("digest", F.coalesce("root", "node").alias("class_id"),
                     (F.col("copies") - 1 + F.coalesce("partners", F.lit(0))).alias("n_links")))
    return (signed.select("doc_id", "digest").join(known, "digest", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")))


def drop_near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each class, that with the smallest id; all
    columns kept. Rows with a null id stay."""
    dropped = (near_copy_classes(docs, id_column, text_column, similarity)
               .where("class_id <> doc_id").select(F.col("doc_id").alias("dropped_id")).distinct())
    return docs.join(dropped, docs[id_column] == dropped["dropped_id"], "left_anti")
