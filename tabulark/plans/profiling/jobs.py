"""Profiling jobs over the census train and test tables.

Each job reads ``census_train`` / ``census_test`` from ``folder`` and returns
one DataFrame. Values are taken as stored unless a job says it cleans them.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from tabulark.census import HIGH_INCOME, TARGET
from tabulark.operators import associations, extracts, imputation, profiles, summaries
from tabulark.operators.columns import numeric_columns
from tabulark.session import new_work_dir
from tabulark.sources.tables import read_table, write_table


def _splits(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "census_train"), read_table(spark, folder, "census_test")


def level_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Share of every string value in train and test and their difference, to
    spot levels whose frequency shifts between splits."""
    train, test = _splits(spark, folder)
    return profiles.level_drift(train, test)


def level_stability_index(spark: SparkSession, folder: str) -> DataFrame:
    """One drift score per string column: the population stability index of
    its value shares between train and test."""
    train, test = _splits(spark, folder)
    return profiles.level_stability_index(train, test)


def unseen_test_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned test values that never occur in train: an encoder fitted on
    train cannot map them."""
    train, test = _splits(spark, folder)
    return profiles.unseen_test_levels(train, test)


def target_rate_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Share of the positive (minority) income class per cleaned value of every
    other string column of train."""
    train, _ = _splits(spark, folder)
    return profiles.target_rate_by_level(train, TARGET)


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned income classes per split and the label each one is encoded as."""
    train, test = _splits(spark, folder)
    return profiles.class_balance(train, test, TARGET)


def approx_distinct_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct values per string column and split, to guard
    encoders against high-cardinality columns."""
    train, test = _splits(spark, folder)
    return profiles.approx_distinct_levels(train, test)


def split_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occupation counts in train beside test; NULL marks a missing value."""
    train, test = _splits(spark, folder)
    return profiles.split_value_counts(train, test, "occupation")


def factor_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Presence flags of every string value in train and in test."""
    train, test = _splits(spark, folder)
    return profiles.factor_coverage(train, test)


def numeric_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, stddev, min and max of every numeric column, train beside test."""
    train, test = _splits(spark, folder)
    return profiles.numeric_comparison(train, test)


def census_profile_report(spark: SparkSession, folder: str) -> DataFrame:
    """Level presence and numeric summaries of train beside test, after
    checking that both splits share one schema."""
    train, test = _splits(spark, folder)
    return profiles.profile_report(train, test)


def unknown_marker_counts(spark: SparkSession, folder: str) -> DataFrame:
    """'?' markers and NULLs per string column and split."""
    train, test = _splits(spark, folder)
    return profiles.unknown_marker_counts(train, test)


def duplicate_record_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact repeated records per split."""
    train, test = _splits(spark, folder)
    return (summaries.duplicate_summary(train).withColumn("split", F.lit("train"))
            .unionByName(summaries.duplicate_summary(test).withColumn("split", F.lit("test")))
            .select("split", "n_rows", "n_distinct", "n_repeated", "n_extra"))


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per value of every string column of train, ranked by frequency."""
    train, _ = _splits(spark, folder)
    return summaries.value_counts(train)


def describe_table(spark: SparkSession, folder: str) -> DataFrame:
    """Non-NULL count, mean, stddev, min and max of every train column."""
    train, _ = _splits(spark, folder)
    return summaries.describe_columns(train)


def census_wrangling_report(spark: SparkSession, folder: str,
                            show_summary: bool = True) -> DataFrame:
    """Mean and sample stddev of weekly hours per age, ordered by age (NULL
    first). Prints the count, mean, stddev, min and max of every column first,
    unless ``show_summary`` is off."""
    train, _ = _splits(spark, folder)
    if show_summary:
        summaries.describe_columns(train).show(truncate=False)
    return summaries.grouped_mean_stddev(train, "age", "hours_per_week",
                                         avg_name="avg_hours", stddev_name="stddev_hours")


def capital_gain_by_education(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, mean and sample stddev of capital gain per education value."""
    train, _ = _splits(spark, folder)
    return summaries.grouped_mean_stddev(train, "education", "capital_gain",
                                         count_name="n_rows", avg_name="avg_gain",
                                         stddev_name="stddev_gain")


def top_k_by_capital_gain(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The k train rows with the highest capital gain (then survey weight, then
    the other columns ascending; NULLs last everywhere), with their position."""
    train, _ = _splits(spark, folder)
    first = ["capital_gain", "fnlwgt"]
    order = ([F.col(c).desc_nulls_last() for c in first]
             + [F.col(c).asc_nulls_last() for c in train.columns if c not in first])
    return summaries.top_k(train, order, k)


def column_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Position, type and role of every train column."""
    from tabulark.operators.columns import column_roles as roles
    train, _ = _splits(spark, folder)
    return roles(train)


def derive_weighted_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Train rows plus weighted_hours = fnlwgt * hours_per_week."""
    train, _ = _splits(spark, folder)
    return train.withColumn("weighted_hours",
                            F.col("fnlwgt").cast("double") * F.col("hours_per_week").cast("double"))


def strip_factor_values(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows with blanks and dots removed from both ends of every string."""
    _, test = _splits(spark, folder)
    return profiles.clean_strings(test)


def sql_projection_view(spark: SparkSession, folder: str) -> DataFrame:
    """Train registered as view ``table1`` and queried with SQL."""
    from tabulark.operators.columns import sql_over_view
    train, _ = _splits(spark, folder)
    return sql_over_view(spark, train, "table1", "SELECT age AS f1, workclass AS f2 FROM table1")


def bernoulli_sample(spark: SparkSession, folder: str, fraction: float = 0.1,
                     seed: int = 42) -> DataFrame:
    """Each train row kept independently with probability ``fraction``; the same
    seed over the same files gives the same rows, however they are partitioned:
    a row's hash with the seed decides, and its place in its file names it."""
    train, _ = _splits(spark, folder)
    place = F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index")
    return train.where(F.pmod(place, F.lit(1_000_000_007)) < fraction * 1_000_000_007)


def custom_function_column(spark: SparkSession, folder: str, fn=None,
                           input_cols: tuple[str, ...] = ("hours_per_week",),
                           name: str = "custom_value") -> DataFrame:
    """Train rows plus a column computed by a caller-supplied vectorised
    function of ``input_cols`` (by default ``functions.udfs.weekly_hours_score``)."""
    from tabulark.functions.udfs import add_function_column, weekly_hours_score
    train, _ = _splits(spark, folder)
    return add_function_column(train, name, fn or weekly_hours_score, list(input_cols))


def map_rows(spark: SparkSession, folder: str, fn=None, schema: str | None = None) -> DataFrame:
    """Every train row's numbers turned into a new row by a caller-supplied
    function with its output ``schema`` (by default
    ``functions.udfs.capital_summary``)."""
    from tabulark.functions import udfs
    train, _ = _splits(spark, folder)
    return udfs.map_rows(train.select(*numeric_columns(train)), fn or udfs.capital_summary,
                         schema or udfs.CAPITAL_SUMMARY)


def log_all_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Natural logs of all numeric train columns, NULL at or below 0."""
    from tabulark.operators import columns
    train, _ = _splits(spark, folder)
    return columns.log_all_columns(train.select(*numeric_columns(train)))


def census_clean_extracts(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Train and test records fit for modelling: cleaned strings, no unknowns,
    no record with two incomes, each record once and no test record in train.
    Writes records/ and the removed rows with their reason (quarantine/), both
    by split, under ``output`` (by default a new folder in the cluster's
    shared folder)."""
    train, test = _splits(spark, folder)
    clean = extracts.clean_extracts(train, test, TARGET)
    output = output or new_work_dir(spark, "clean-extracts")
    clean.counted.persist(StorageLevel.DISK_ONLY)
    try:
        write_table(clean.quarantine, output, "quarantine", ["split"])
        return write_table(clean.records, output, "records", ["split"])
    finally:
        clean.counted.unpersist()


def census_imputed_extracts(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Every train and test record, cleaned, with unknown and missing values
    filled by the most frequent string or the median of train, and the names of
    the columns filled. Income is never filled. Writes fill_values/, for later
    extracts, and records/ by split under ``output`` (by default a new folder
    in the cluster's shared folder)."""
    train, test = _splits(spark, folder)
    profiles.assert_same_schema(train, test)
    train, test = profiles.clean_strings(train), profiles.clean_strings(test)
    output = output or new_work_dir(spark, "imputed-extracts")
    fills = write_table(imputation.learn_fill_values(train, exclude=(TARGET,)), output, "fill_values")
    records = imputation.fill_missing(profiles.tagged(train, test), fills, exclude=("split", TARGET))
    return write_table(records, output, "records", ["split"])


def column_associations(spark: SparkSession, folder: str) -> DataFrame:
    """How strongly each pair of cleaned train columns goes together: finds
    redundant columns and those that tell most about income."""
    train, _ = _splits(spark, folder)
    return associations.column_associations(profiles.clean_strings(train))


def census_population_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Persons that each education and sex stands for by survey weight, their
    high-income share and mean weekly hours, with subtotals."""
    train, test = _splits(spark, folder)
    rows = profiles.clean_strings(train.unionByName(test).select(
        "education", "sex", TARGET, "fnlwgt", "hours_per_week"))
    return summaries.weighted_groups(
        rows, ["education", "sex"], "fnlwgt", F.col(TARGET) == HIGH_INCOME, "hours_per_week"
    ).withColumnsRenamed({"share": "high_income_share", "mean": "mean_hours"})
