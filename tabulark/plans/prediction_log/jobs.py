"""Evaluation and validation jobs over ``scored_rows`` and ``model_runs``.

Unless a job says otherwise, re-delivered records count once (the
earliest-ingested copy) and rows without label or prediction are left out of
hard-prediction metrics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tabulark.functions.hashing import md5_bucket
from tabulark.functions.metrics import confusion_aggregates, with_hard_areas
from tabulark.operators import calibration, curves, prediction_log as plog, scoring_history as history
from tabulark.session import new_work_dir
from tabulark.sources.tables import read_table, write_table


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "scored_rows")


def _deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    return plog.earliest_deliveries(_log(spark, folder))


def _runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_runs")


def run_hard_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: n_rows, tp, fp, fn, tn and both hard-prediction areas."""
    return plog.hard_metrics(_deduplicated(spark, folder), ["run_id"])


def area_under_roc_hard(spark: SparkSession, folder: str) -> DataFrame:
    """ROC area of each run's hard predictions."""
    return run_hard_metrics(spark, folder).select("run_id", "area_under_roc")


def area_under_pr_hard(spark: SparkSession, folder: str) -> DataFrame:
    """Precision-recall area of each run's hard predictions."""
    return run_hard_metrics(spark, folder).select("run_id", "area_under_pr")


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    """Model, dataset and both hard-prediction areas of every registered run.
    Metrics are computed per run first, so the join sees one row per run."""
    metrics = run_hard_metrics(spark, folder)
    runs = _runs(spark, folder).select("run_id", "model_name", "dataset")
    return metrics.join(runs, "run_id", "inner").select(
        "run_id", "model_name", "dataset", "area_under_roc", "area_under_pr")


def confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts of each run plus the rows that could not be counted."""
    return plog.confusion_counts(_deduplicated(spark, folder))


def prediction_log_evaluation(spark: SparkSession, folder: str,
                              output: str | None = None) -> DataFrame:
    """Confusion counts and hard areas per model name and dataset of the
    registry, written as metrics/ under ``output`` (by default a new folder in
    the cluster's shared folder). Counts are summed per run before the join,
    then per group."""
    per_run = plog.countable(_deduplicated(spark, folder)).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *confusion_aggregates())
    runs = _runs(spark, folder).select("run_id", "model_name", "dataset")
    grouped = per_run.join(runs, "run_id", "inner").groupBy("model_name", "dataset").agg(
        *[F.sum(c).alias(c) for c in ("n_rows", "tp", "fp", "fn", "tn")])
    metrics = with_hard_areas(grouped).select(
        "model_name", "dataset", "n_rows", "tp", "fp", "fn", "tn", "area_under_roc",
        "area_under_pr")
    return write_table(metrics, output or new_work_dir(spark, "log-evaluation"), "metrics")


def prediction_log_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Per run over raw rows: re-deliveries, missing and invalid values, late
    arrivals and whether the run is registered."""
    return plog.validation_report(_log(spark, folder), _runs(spark, folder))


def score_stats_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and sample stddev of predicted probability per run and label."""
    return plog.score_stats_by_label(_deduplicated(spark, folder))


def hourly_run_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts and hard areas per run and hour of scoring time."""
    return plog.hourly_metrics(_deduplicated(spark, folder))


def hash_train_test_split(spark: SparkSession, folder: str, salt: str = "42",
                          train_buckets: int = 80) -> DataFrame:
    """Every log row with a stable bucket of its row_no (0-99) and its split:
    'train' below ``train_buckets``, else 'test'."""
    log = _log(spark, folder)
    bucket = md5_bucket("row_no", salt, 100)
    return log.withColumn("bucket", bucket).withColumn(
        "split", F.when(F.col("bucket") < train_buckets, "train").otherwise("test"))


def ranking_roc_from_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC area of each run ranked by probability."""
    areas = curves.ranking_areas(_deduplicated(spark, folder), ["run_id"])
    return areas.select("run_id", "area_under_roc")


def ranking_pr_from_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Exact precision-recall area of each run ranked by probability."""
    areas = curves.ranking_areas(_deduplicated(spark, folder), ["run_id"])
    return areas.select("run_id", "area_under_pr")


def approx_roc_binned(spark: SparkSession, folder: str, thresholds: int = 1000) -> DataFrame:
    """ROC area of each run from at most ``thresholds`` probabilities."""
    return curves.approximate_roc_area(_deduplicated(spark, folder), ["run_id"],
                                       thresholds=thresholds)


def probability_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and tenth of the probability range: mean predicted probability
    against the observed positive rate, after keeping the earliest delivery."""
    return plog.calibration_bins(_deduplicated(spark, folder))


def run_lateness_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: how long rows take from scoring to the log (median, 99th
    percentile, maximum), to size streaming watermarks."""
    return plog.lateness_profile(_log(spark, folder))


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: precision, recall and F1 at probability thresholds 0.00, 0.05,
    ..., 1.00, after keeping the earliest delivery."""
    return plog.threshold_sweep(_deduplicated(spark, folder))


def lift_by_decile(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and tenth of rows ranked by probability: positive rate, lift
    and cumulative lift, after keeping the earliest delivery."""
    return curves.lift_by_decile(_deduplicated(spark, folder), ["run_id"])


def calibration_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: how the gap between predicted probability and observed
    positive rate moved from its first to its last month of scoring, after
    keeping the earliest delivery."""
    return plog.calibration_drift(_deduplicated(spark, folder))


def outdated_model_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Per scored record: the newest model fitted for its dataset by then, and
    whether the record's own model was outdated."""
    last = _log(spark, folder).agg(F.max("scored_at")).first()[0]
    return history.newest_models(_deduplicated(spark, folder), _runs(spark, folder),
                                 F.lit(last).cast("timestamp"))


def concurrent_run_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of the same model that scored records at the same time."""
    return history.concurrent_runs(_deduplicated(spark, folder), _runs(spark, folder))


def model_succession_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: predictions changed, mended and broken since the run fitted
    before it for the same dataset."""
    return history.succession_changes(_deduplicated(spark, folder), _runs(spark, folder))


def run_record_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: about how many records it shares with the run fitted before it
    for the same dataset."""
    return history.record_overlap(_log(spark, folder), _runs(spark, folder))


def run_metric_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Both hard-prediction areas of each run with their 95% confidence intervals."""
    return plog.metric_intervals(_deduplicated(spark, folder))


def setting_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Mean areas of the runs per model setting and its value."""
    return plog.setting_effects(compare_models(spark, folder), _runs(spark, folder))


def probability_quantile_history(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Monthly quantiles of each run's probabilities. Writes summaries/, one per
    run and day, and reads nothing else for the quantiles."""
    summaries = write_table(plog.daily_summaries(_deduplicated(spark, folder)),
                            output or new_work_dir(spark, "probabilities"), "summaries")
    month = F.trunc("day", "month").alias("month")
    return plog.period_quantiles(summaries, month, {"p05": 0.05, "p50": 0.5, "p95": 0.95})


def probability_recalibration(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The true positive rate that each predicted probability of a run stands
    for, written as corrections/ for later scoring."""
    rates = calibration.calibrated_rates(_deduplicated(spark, folder), ["run_id"])
    return write_table(rates, output or new_work_dir(spark, "recalibration"), "corrections")
