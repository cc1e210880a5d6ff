"""How scoring runs relate in time: newer models that a record missed, runs of
one model that overlap, runs that follow each other.

``log`` holds each scored record once (see ``earliest_deliveries``), ``runs``
is the registry of runs. Runs are few next to records, but nothing here puts
the records, or the runs of a dataset, into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tabulark.operators.prediction_log import countable
from tabulark.operators.running import previous_values
from tabulark.operators.timelines import join_latest, join_spans

SKETCH_BITS = 16


def newest_models(log: DataFrame, runs: DataFrame, until: Column) -> DataFrame:
    """Per record of a registered run: the run fitted last for its dataset when
    it was scored, and whether that model is newer than the one that scored it.
    No record may be scored after ``until``."""
    own = runs.select("run_id", "dataset", F.col("fitted_at").alias("_own_fit"))
    fits = runs.select("dataset", F.col("run_id").alias("newest_run_id"), F.col("fitted_at").alias("newest_fitted_at"))
    found = join_latest(log.select("run_id", "row_no", "scored_at").join(own, "run_id"), "scored_at",
                        fits, "newest_fitted_at", "newest_run_id", ["dataset"], until)
    return found.select("run_id", "row_no", "scored_at", "newest_run_id", "newest_fitted_at",
                        F.coalesce(F.col("newest_fitted_at") > F.col("_own_fit"), F.lit(False)).alias("outdated"))


def concurrent_runs(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Per ordered pair of runs of one model: the records of the first that were
    scored between the other's first and last record, and the first and last
    time of these. Pairs without such records are absent."""
    records = log.select("run_id", "scored_at").join(runs.select("run_id", "model_name"), "run_id")
    active = records.groupBy(F.col("run_id").alias("other_run_id"), "model_name").agg(
        F.min("scored_at").alias("_from"), F.max("scored_at").alias("_to"))
    return (join_spans(records, "scored_at", active, "_from", "_to", ["model_name"])
            .where("run_id <> other_run_id").groupBy("run_id", "other_run_id")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.min("scored_at").alias("first_at"),
                 F.max("scored_at").alias("last_at")))


def succession_changes(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run with a run fitted before it for the same dataset: how predictions
    for equal row numbers changed from that run to this one, over records with
    a label and a prediction.

    Every record takes part twice at most, for its own run and for the next, so
    the two runs meet by record number without a join of the log with itself."""
    follows = previous_values(runs.select("run_id", "dataset", "fitted_at"), ["dataset"],
                              [F.col("fitted_at"), F.col("run_id")], "run_id", "previous_run_id")
    pairs = follows.where(F.col("previous_run_id").isNotNull()).select("run_id", "previous_run_id")
    roles = pairs.select(F.col("run_id").alias("_scored_by"), F.inline(F.array(
        F.struct("run_id", F.lit(True).alias("_new"))))).union(
        pairs.select(F.col("previous_run_id"), F.col("run_id"), F.lit(False)))
    scored = countable(log).select(F.col("run_id").alias("_scored_by"), "row_no", "prediction",
                                   (F.col("prediction") == F.col("label")).alias("_right"))

    def of(new: bool, column: str) -> Column:
        return F.max(F.when(F.col("_new") == new, F.col(column)))

    records = scored.join(roles, "_scored_by").groupBy("run_id", "row_no").agg(
        of(True, "prediction").alias("now"), of(False, "prediction").alias("before"),
        of(True, "_right").alias("right_now"), of(False, "_right").alias("right_before"))
    both = F.col("now").isNotNull() & F.col("before").isNotNull()
    counts = {"n_common": both, "n_only_run": F.col("before").isNull(), "n_only_previous": F.col("now").isNull(),
              "n_changed": both & (F.col("now") != F.col("before")),
              "n_mended": F.col("right_now") & ~F.col("right_before"),
              "n_broken": ~F.col("right_now") & F.col("right_before")}
    counted = records.groupBy("run_id").agg(*[F.count_if(c).alias(n) for n, c in counts.items()])
    return pairs.join(counted, "run_id", "left").select(
        "run_id", "previous_run_id", *[F.coalesce(n, F.lit(0).cast("bigint")).alias(n) for n in counts])


def record_overlap(log: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run with a run before it for the same dataset: approximately how many
    record numbers both scored, how many only this run and how many only the
    earlier one.

    Each run is reduced to a sketch of fixed size, from which overlaps with any
    other run follow; results are off by about 1% of the larger run."""
    sketches = log.groupBy("run_id").agg(F.theta_sketch_agg("row_no", SKETCH_BITS).alias("_own"))
    pairs = (previous_values(runs.select("run_id", "dataset", "fitted_at"), ["dataset"],
                             [F.col("fitted_at"), F.col("run_id")], "run_id", "previous_run_id")
             .where(F.col("previous_run_id").isNotNull()).select("run_id", "previous_run_id"))
    before = sketches.withColumnsRenamed({"run_id": "previous_run_id", "_own": "_before"})
    both = pairs.join(sketches, "run_id").join(before, "previous_run_id")
    return both.select("run_id", "previous_run_id", *[F.theta_sketch_estimate(sketch).alias(name) for name, sketch in (
        ("n_common", F.theta_intersection("_own", "_before")), ("n_only_run", F.theta_difference("_own", "_before")),
        ("n_only_previous", F.theta_difference("_before", "_own")))])
