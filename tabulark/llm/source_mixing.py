"""Mix the sources of a corpus in given proportions and deal the mix into
shards that are each a fair sample of it.

Every source gets a quota of words by its weight, at most a few times its own
size. Its documents stand in a random order, repeated as often as needed; the
quota is the front of that line, cut into blocks of about equal size. A tree
deals the blocks: at every node the shards are halved, and a multivariate
hypergeometric draw says how many blocks of each source go to the left half.
So each shard gets what a shuffle of all blocks would give it, yet the blocks
are never shuffled together, and any task can work out any shard alone from
the sources' quotas. Blocks are drawn without overlap, in permuted order, and
the documents of a shard are shuffled within it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from tabulark.llm.shingles import mix
from tabulark.operators.running import rank_within_groups, running_totals
from tabulark.session import use_shared_checkpoints

WEIGHTS = (5, 2, 1)
SHARE = 1.5            # words of the mix per word of the corpus
REPEATS = 2            # how often the mix may hold a document
BLOCK_WORDS = 1 << 14
MOST_BLOCKS = 1 << 28  # a larger corpus has larger blocks; draws take whole numbers below 10^9
SHARD_BLOCKS = 256
SOURCES = 4096         # sources that one tree deals together
SPAN = 1024            # shards that one row of work deals
SALTS = 64             # tasks that share the rows of one source when its quota is looked up


def count_words(text: Column) -> Column:
    """Runs of characters other than blanks, tabs and line ends; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = SHARE,
                   repeats: int = REPEATS) -> DataFrame:
    """``sizes`` (source, source_size) with each source's number and target.

    Sources are numbered from 1 by name (code points), null last, and take the
    ``weights`` in turn. Together the targets are ``share`` times all sizes; no
    target exceeds ``repeats`` times its source, and what that leaves over goes
    to the others by weight. Each target is therefore the smaller of its limit
    and weight * level, with one level for all: the highest that follows from
    taking the sources with the lowest limits per weight, however many, as full."""
    named = rank_within_groups(sizes, [], [F.col("source").isNull(), F.col("source")], "number")
    cycle = F.array(*[F.lit(w).cast("long") for w in weights])
    weighted = named.withColumns({"weight": F.get(cycle, (F.col("number") - 1) % len(weights)),
                                  "limit": F.col("source_size") * repeats})
    full = running_totals(weighted, [], [F.col("limit") / F.col("weight"), F.col("number")],
                          ["limit", "weight"], ["full_limit", "full_weight"])
    total = weighted.agg(F.sum("source_size").alias("words"), F.sum("weight").alias("weight")).first()
    if not total.weight:
        return weighted.select("source", "source_size", "number", F.lit(0.0).alias("target"))
    wanted = min(share, repeats) * total.words
    level = full.where(F.col("full_weight") < total.weight).agg(
        F.max((F.lit(wanted) - F.col("full_limit")) / (F.lit(total.weight) - F.col("full_weight")))).first()[0]
    level = max(level or 0.0, wanted / total.weight)
    return weighted.select("source", "source_size", "number",
                           F.least(F.col("weight") * F.lit(level), F.col("limit").cast("double")).alias("target"))


def permuted(positions: np.ndarray, count: int, key: int) -> np.ndarray:
    """Where a random order of 0 .. ``count`` - 1 that depends on ``key`` has
    the given positions; every number comes up once."""
    half = np.uint64((max(count - 1, 1).bit_length() + 1) // 2)
    low = (np.uint64(1) << half) - np.uint64(1)
    values, left = positions.astype(np.uint64), np.arange(len(positions))
    while len(left):
        at = values[left]
        for turn in range(4):
            word = np.full(1, key * 4 + turn, np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            at = (at & low) << half | (at >> half ^ mix((at & low) + mix(word)) & low)
        values[left] = at
        left = left[at >= count]
    return values.astype(np.int64)


def shard_blocks(blocks: np.ndarray, shards: int, first: int, last: int,
                 seed: Sequence[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For the shards from ``first`` to before ``last``: the shard, how many of
    each source's ``blocks`` it gets, and how many went to earlier shards."""
    total = int(blocks.sum())

    def split(low: int, high: int, here: np.ndarray, earlier: np.ndarray):
        if high <= first or low >= last:
            return
        if high - low == 1:
            yield low, here, earlier
            return
        middle = (low + high) // 2
        to_left = total * middle // shards - total * low // shards
        draw = np.random.default_rng([*seed, low, high])
        left = draw.multivariate_hypergeometric(here, to_left, method="marginals")
        yield from split(low, middle, left, earlier)
        yield from split(middle, high, here - left, earlier + left)

    return split(0, shards, blocks, np.zeros_like(blocks))


def deal_blocks(quotas: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """(number, block, shard) for every block of ``quotas`` (number, blocks)."""
    groups = (quotas.groupBy(F.floor((F.col("number") - 1) / SOURCES).alias("tree"))
              .agg(F.array_sort(F.collect_list(F.struct("number", "blocks"))).alias("quotas")))
    spans = groups.select("tree", F.col("quotas.number").alias("numbers"), F.col("quotas.blocks").alias("blocks"),
                          F.explode(F.sequence(F.lit(0), F.lit(shards - 1), F.lit(SPAN))).alias("first"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                numbers, blocks = np.array(row["numbers"]), np.array(row["blocks"], np.int64)
                last = min(row["first"] + SPAN, shards)
                for shard, here, earlier in shard_blocks(blocks, shards, row["first"], last, [seed, row["tree"]]):
                    held = np.flatnonzero(here)
                    drawn = [permuted(np.arange(earlier[s], earlier[s] + here[s]), int(blocks[s]), int(numbers[s]) + seed)
                             for s in held]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat(numbers[held], here[held]), pa.int64()),
                         pa.array(np.concatenate([*drawn, np.empty(0, np.int64)])),
                         pa.array(np.full(int(here.sum()), shard), pa.int64())], ["number", "block", "shard"])

    return spans.repartition("tree", "first").mapInArrow(deal, "number long, block long, shard long")


def mix_sources(docs: DataFrame, id_column: str = "doc_id", source_column: str = "source",
                text_column: str = "text", weights: Sequence[int] = WEIGHTS, share: float = SHARE,
                repeats: int = REPEATS, seed: int = 0) -> DataFrame:
    """Where the mix holds each document.

    One row per copy: doc_id, source, source_row (the document's place in its
    source's random order), size (words), source_size, target (of the source,
    see :func:`source_targets`), shard, place (from 1 within the shard), taken
    (words; a source's last copy may be cut to meet the target, all others are
    whole). A document that the mix leaves out has one row with taken 0 and no
    shard. The same input gives the same mix.

    Null texts have no words, a null source is a source like others, repeated
    rows and null ids count as separate documents; other columns are ignored.
    An empty table gives no rows.
    """
    use_shared_checkpoints(docs.sparkSession)
    sized = docs.select(F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"),
                        count_words(F.col(text_column)).alias("size"), F.lit(1).alias("one")).checkpoint()
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = (source_targets(sizes, weights, share, repeats)
               .withColumn("quota", F.floor(F.col("target") + 0.5).cast("long")).checkpoint())
    words = sources.agg(F.sum("quota")).first()[0] or 0
    block_words = max(BLOCK_WORDS, -(-words // MOST_BLOCKS))
    quotas = sources.where("quota > 0").select("number", F.ceil(F.col("quota") / block_words).alias("blocks"))
    shards = max(1, -(-words // (block_words * SHARD_BLOCKS)))

    line = running_totals(sized, ["source"], [F.xxhash64(F.lit(seed), "doc_id"), F.col("doc_id"), F.col("size")],
                          ["size", "one"], ["end", "source_row"]).withColumn("salt", F.pmod("source_row", F.lit(SALTS)))
    salted = sources.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))) \
        .withColumnRenamed("source", "name")
    begin = F.col("turn") * F.col("source_size") + F.col("end") - F.col("size")
    copies = (line.join(salted, line["source"].eqNullSafe(salted["name"]) & (line["salt"] == salted["salt"]))
              .drop("salt", "name", "one")
              .withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
              .withColumn("begin", begin)
              .withColumn("taken", F.greatest(F.least("size", F.col("quota") - F.col("begin")), F.lit(0)))
              .where("taken > 0 or turn = 0")
              # A row of its own number finds no block, and such rows do not meet in one task.
              .withColumn("block", F.when(F.col("taken") > 0, F.floor(F.col("begin") / block_words))
                          .otherwise(-F.col("source_row"))))
    within = Window.partitionBy("shard", F.when(F.col("shard").isNull(), F.col("source_row"))) \
        .orderBy(F.xxhash64(F.lit(seed), "number", "source_row", "turn"), "number", "source_row", "turn")
    return (copies.join(deal_blocks(quotas, shards, seed), ["number", "block"], "left")
            .withColumn("place", F.when(F.col("shard").isNotNull(), F.row_number().over(within)))
            .select("doc_id", "source", "source_row", "size", "source_size", "target", "shard", "place", "taken"))
