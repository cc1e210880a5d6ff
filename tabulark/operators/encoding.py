"""Categorical encoding fitted on train only.

Each string value gets an index by falling frequency on train (ties by
ascending code point). The levels stay a distributed table however many there
are: ``fit_levels`` returns it, ``prepare_splits`` writes it to the shared
folder, and indexes are attached by joins whose kind Spark chooses from the
table's size. Only the number of levels per column reaches the driver; the
one-hot encoder and the assembler need no more.

``prepare_splits`` also quarantines rows that cannot be encoded: rows with a
NULL in any column, and rows holding a string value the train levels do not
contain.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tabulark.functions.strings import strip_chars
from tabulark.operators.columns import factor_columns, numeric_columns
from tabulark.operators.profiles import assert_same_schema, clean_strings
from tabulark.operators.running import rank_within_groups
from tabulark.operators.summaries import long_values
from tabulark.session import new_work_dir

ENCODED, NULL_VALUE, UNSEEN_VALUE = "encoded", "null_value", "unseen_value"
ROWS_PER_PARTITION, FULL_PARTITION, SMALL_PARTITIONS = 20_000, 1_000_000, 24


def fit_levels(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(column_name, value, n, level_index) for every non-NULL value of each
    string column: n rows hold it, level_index 0, 1, ... by falling n, ties by
    ascending code point, as double."""
    columns = list(columns) if columns is not None else factor_columns(df)
    counts = (long_values(df.select(*columns), columns)
              .where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    ranked = rank_within_groups(counts, ["column_name"],
                                [-F.col("n"), F.col("value")], "_rank")
    return ranked.select("column_name", "value", "n",
                         (F.col("_rank") - 1).cast("double").alias("level_index"))


def write_levels(levels: DataFrame, path: str) -> DataFrame:
    """Write a level table by column, so that each column's part has a known
    size when it is joined, and return the written table."""
    levels.write.partitionBy("column_name").parquet(path)
    return levels.sparkSession.read.schema(levels.schema).parquet(path)


def level_counts(levels: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """Number of levels per column, 0 for a column without any."""
    known = {r.column_name: r["count"] for r in levels.groupBy("column_name").count().collect()}
    return {c: known.get(c, 0) for c in columns}


def attach_indexes(df: DataFrame, levels: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` with ``<column>__idx`` per column: the value's level index, NULL
    for NULL and for values that are no level."""
    for c in columns:
        own = levels.where(F.col("column_name") == c).select(
            F.col("value").alias("_level"), F.col("level_index").alias(f"{c}__idx"))
        df = df.join(own, df[f"`{c}`"] == own["_level"], "left").drop("_level")
    return df


def fitting_partitions(n_rows: int) -> int:
    """Partitions for an iterative fit of ``n_rows``. A fit runs one task per
    partition in each of its many passes, so only the first SMALL_PARTITIONS,
    which give a small table its parallelism, are small; more rows fill them up
    to FULL_PARTITION rows each before there are more."""
    return max(1, min(SMALL_PARTITIONS, -(-n_rows // ROWS_PER_PARTITION)), -(-n_rows // FULL_PARTITION))


def spread_for_fitting(df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Deal encoded rows (label, features, ...) evenly for iterative fits. Number
    and content of the partitions follow from the rows alone, not from files or
    cores, so a model that samples rows per partition is the same on every
    cluster. ``n_rows`` saves counting rows whose number is known."""
    keyed = df.withColumn("_key", F.xxhash64(*df.columns))
    return keyed.repartition(fitting_partitions(df.count() if n_rows is None else n_rows), "_key").sortWithinPartitions("_key").drop("_key")


@dataclass
class PreparedSplits:
    """Encoded rows (split, label, features as a Spark ML vector), the rows
    set aside with a reason, the fitted encoder, and the splits of all input
    rows without a NULL."""
    rows: DataFrame
    quarantine: DataFrame
    encoder: "FeatureEncoder"
    complete: DataFrame

    def for_fitting(self, split: str | None = None) -> DataFrame:
        """All encoded rows, or those of one split without their split column,
        dealt by :func:`spread_for_fitting`. Complete rows are counted instead of
        encoded ones, which takes no encoding: on train they are the same, on test
        those with unseen values are counted too."""
        if split is None:
            return spread_for_fitting(self.rows, self.complete.count())
        own = F.col("split") == split
        return spread_for_fitting(self.rows.where(own).drop("split"), self.complete.where(own).count())

    def with_array_features(self) -> DataFrame:
        """split, label, features as array<double>."""
        return self.rows.select("split", "label",
                                vector_to_array("features").alias("features"))


@dataclass
class FeatureEncoder:
    """Fitted encoding: the level table with its counts per string column, and
    the Spark ML pipeline from indexes and numbers to features."""
    target: str
    target_is_factor: bool
    numeric: list[str]
    factors: list[str]
    levels: DataFrame
    n_levels: dict[str, int]
    pipeline: PipelineModel

    @property
    def blocks(self) -> list[str]:
        """Factors with a one-hot block, in feature order."""
        return one_hot_factors(self.factors, self.n_levels, self.target)

    @property
    def block_widths(self) -> dict[str, int]:
        return {c: max(self.n_levels[c] - 1, 0) for c in self.factors if c != self.target}

    def indexed(self, cleaned: DataFrame) -> DataFrame:
        """Cleaned rows with level indexes and ``_ok``: no NULL in any column
        and only known string values."""
        rows = attach_indexes(cleaned, self.levels, self.factors)
        ok = _all_columns_present(cleaned)
        for c in self.factors:
            ok = ok & F.col(f"{c}__idx").isNotNull()
        return rows.withColumn("_ok", ok)

    def transform(self, indexed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Encode the good rows of :meth:`indexed`; ``keep`` names cleaned
        columns to carry along after the features. Without the target column
        there is no label."""
        out = self.pipeline.transform(indexed.where("_ok"))
        label = F.col(f"{self.target}__idx" if self.target_is_factor else self.target)
        return out.select(label.cast("double").alias("label"), F.col("features"),
                          *[F.col(c).alias(f"kept_{c}") for c in keep])

    def encode_new(self, df: DataFrame, chars: str = " .") -> DataFrame:
        """Clean new rows the way train was cleaned, keep the encodable ones
        and encode them (label, features)."""
        return self.transform(self.indexed(clean_strings(df, chars)))

    def encode_unlabelled(self, df: DataFrame, chars: str = " .") -> DataFrame:
        """Every row of ``df`` with its features and a status: ENCODED,
        NULL_VALUE or UNSEEN_VALUE, judged without the target. Features of
        rows that could not be encoded are placeholders."""
        factors = [c for c in self.factors if c != self.target]
        cleaned = df.withColumns({c: strip_chars(F.col(c), chars) for c in factors}).drop(self.target)
        rows = attach_indexes(cleaned, self.levels, factors)
        missing, unseen = F.lit(False), F.lit(False)
        for c in factors + self.numeric:
            missing = missing | F.col(c).isNull()
        for c in factors:
            unseen = unseen | F.col(f"{c}__idx").isNull()
        places = {c: F.coalesce(c, F.lit(0)) for c in [*self.numeric, *[f"{f}__idx" for f in factors]]}
        return self.pipeline.transform(
            rows.withColumn("status", F.when(missing, NULL_VALUE).when(unseen, UNSEEN_VALUE)
                            .otherwise(ENCODED)).withColumns(places))

    def target_values(self) -> dict[int, str]:
        """Train values of a factor target that labels 0 and 1 stand for."""
        rows = self.levels.where((F.col("column_name") == self.target) & (F.col("level_index") < 2))
        return {0: None, 1: None} | {int(r.level_index): r.value for r in rows.collect()}

    def save(self, path: str) -> None:
        """Save levels, pipeline and column roles for later scoring."""
        self.pipeline.save(f"{path}/pipeline")
        self.levels.write.partitionBy("column_name").parquet(f"{path}/levels")
        roles = [(self.target, self.target_is_factor, self.numeric, self.factors, self.n_levels)]
        self.levels.sparkSession.createDataFrame(
            roles, "target string, target_is_factor boolean, numeric array<string>, "
                   "factors array<string>, n_levels map<string, bigint>"
        ).write.parquet(f"{path}/roles")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureEncoder":
        """The encoder that :meth:`save` wrote."""
        roles = spark.read.parquet(f"{path}/roles").first()
        levels = spark.read.schema("value string, n bigint, level_index double, column_name string") \
            .parquet(f"{path}/levels")
        return cls(roles.target, roles.target_is_factor, roles.numeric, roles.factors, levels,
                   roles.n_levels, PipelineModel.load(f"{path}/pipeline"))


def one_hot_factors(factors: Sequence[str], n_levels: dict[str, int], target: str) -> list[str]:
    """Factors that get a one-hot block: all but the target with two levels or more."""
    return [c for c in factors if c != target and n_levels[c] >= 2]


def fit_on_train(stage, train: DataFrame, test: DataFrame):
    """Fit a Spark ML estimator (or pipeline) on ``train`` only and apply the
    fitted model to both splits, after checking the splits share a schema.
    Returns (model, transformed train, transformed test)."""
    assert_same_schema(train, test)
    model = stage.fit(train)
    return model, model.transform(train), model.transform(test)


def _all_columns_present(df: DataFrame) -> Column:
    ok = F.lit(True)
    for c in df.columns:
        ok = ok & F.col(f"`{c}`").isNotNull()
    return ok


def _with_split(parts: dict[str, DataFrame]) -> DataFrame:
    train, test = (parts[name].select(F.lit(name).alias("split"), "*") for name in ("train", "test"))
    return train.unionByName(test)


def prepare_splits(train: DataFrame, test: DataFrame, target: str,
                   chars: str = " .", keep: Sequence[str] = ()) -> PreparedSplits:
    """Clean, quarantine, fit encoders on kept train rows and encode both splits.

    Factors are the string columns and numerics the int and double columns.
    A factor target becomes the label through its index (majority class 0.0);
    a numeric target is the label unchanged and leaves the features. Features
    are the numerics other than the target in schema order, then one one-hot
    block of width k-1 per other factor with k >= 2 levels, in schema order.
    Columns named in ``keep`` ride along (cleaned) as ``kept_<name>``.
    """
    assert_same_schema(train, test)
    spark = train.sparkSession
    train_c, test_c = clean_strings(train, chars), clean_strings(test, chars)
    factors = factor_columns(train_c)
    numeric = numeric_columns(train_c, exclude=[target])
    complete = {"train": train.where(_all_columns_present(train)), "test": test.where(_all_columns_present(test))}
    levels = write_levels(fit_levels(clean_strings(complete["train"], chars), factors),
                          new_work_dir(spark, "levels"))
    n_levels = level_counts(levels, factors)

    blocks = one_hot_factors(factors, n_levels, target)
    stages = [OneHotEncoder(inputCols=[f"{c}__idx" for c in blocks],
                            outputCols=[f"{c}__vec" for c in blocks], dropLast=True)] if blocks else []
    stages.append(VectorAssembler(inputCols=numeric + [f"{c}__vec" for c in blocks],
                                  outputCol="features", handleInvalid="error"))
    # The largest index of each column is all that the encoder learns.
    largest = spark.range(1).select(*[F.lit(0.0).alias(c) for c in numeric],
                                    *[F.lit(n_levels[c] - 1.0).alias(f"{c}__idx") for c in blocks])
    encoder = FeatureEncoder(target, target in factors, numeric, factors, levels, n_levels,
                             Pipeline(stages=stages).fit(largest))

    indexed = encoder.indexed(train_c.withColumn("split", F.lit("train"))
                              .unionByName(test_c.withColumn("split", F.lit("test"))))
    reason = F.when(~_all_columns_present(train_c), NULL_VALUE).otherwise(UNSEEN_VALUE)
    quarantine = indexed.where("not _ok").select(*train_c.columns, "split", reason.alias("reason"))
    # Spark moves no filter below the assembler, so each split is encoded by itself:
    # who reads one split does not encode the other.
    encoded = {name: encoder.transform(encoder.indexed(part), keep) for name, part in (("train", train_c), ("test", test_c))}
    return PreparedSplits(_with_split(encoded), quarantine, encoder,
                          _with_split({name: part.select() for name, part in complete.items()}))


def feature_layout(spark, encoder: FeatureEncoder) -> DataFrame:
    """Block layout of the one-hot part of the features, from a fitted
    encoder: per factor other than the target, in schema order, n_levels,
    width (n_levels - 1, or 0), block_start (after the numeric positions and
    the earlier blocks) and total_width."""
    rows, start = [], len(encoder.numeric)
    for c in encoder.factors:
        if encoder.target_is_factor and c == encoder.target:
            continue
        k = encoder.n_levels[c]
        width = max(k - 1, 0)
        rows.append([c, k, width, start])
        start += width
    return spark.createDataFrame(
        [tuple(r + [start]) for r in rows],
        "column_name string, n_levels int, width int, block_start int, total_width int")
