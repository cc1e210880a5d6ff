"""Operators over a prediction log: one row per scored record per scoring run
(run_id, row_no, label, prediction, probability, scored_at, ingested_at).

Records can be delivered more than once. ``earliest_deliveries`` keeps, per
(run_id, row_no), the earliest-ingested copy (then the smallest prediction,
then the smallest label, NULLs last). It shuffles once on (run_id, row_no),
which spreads even a run holding a third of the log evenly over all tasks;
the per-run aggregations after it combine partially before their shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from tabulark.functions.metrics import confusion_aggregates, with_hard_areas

LOG_COLUMNS = ["run_id", "row_no", "label", "prediction", "probability", "scored_at",
               "ingested_at"]
RECORD_KEY = ["run_id", "row_no"]
RESAMPLES = 2000
SKETCH_SIZE = 1000


def delivery_order() -> list[Column]:
    """Sort order whose first row is the copy to keep: earliest ingested_at,
    then smallest prediction, then smallest label (NULLs last), then the rest."""
    return [F.col(c).asc_nulls_last()
            for c in ("ingested_at", "prediction", "label", "probability", "scored_at")]


def earliest_deliveries(log: DataFrame) -> DataFrame:
    """One row per (run_id, row_no): the first copy in :func:`delivery_order`.

    Spark plans the ``row_number() = 1`` filter as a group limit applied on
    each task before the shuffle and again after it, so re-deliveries are
    dropped map-side; every window partition is a single record."""
    w = Window.partitionBy(*RECORD_KEY).orderBy(*delivery_order())
    return (log.select(*LOG_COLUMNS).withColumn("_copy", F.row_number().over(w))
            .where(F.col("_copy") == 1).drop("_copy"))


def countable(log: DataFrame) -> DataFrame:
    """Rows with both a label and a prediction."""
    return log.where(F.col("label").isNotNull() & F.col("prediction").isNotNull())


def hard_metrics(log: DataFrame, group_cols: Sequence[str | Column],
                 with_counts: bool = True) -> DataFrame:
    """Per group: n_rows, tp, fp, fn, tn and both hard-prediction areas, over
    rows that have a label and a prediction."""
    counts = countable(log).groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n_rows"), *confusion_aggregates())
    out = with_hard_areas(counts)
    return out if with_counts else out.drop("n_rows", "tp", "fp", "fn", "tn")


def confusion_counts(log: DataFrame) -> DataFrame:
    """Per run: rows, rows without label, rows with a label but no prediction,
    and tp, fp, fn, tn over rows that have both."""
    has_both = F.col("label").isNotNull() & F.col("prediction").isNotNull()
    pos, says_pos = F.col("label") == 1.0, F.col("prediction") == 1.0
    return log.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("label").isNull()).alias("n_null_label"),
        F.count_if(F.col("label").isNotNull() & F.col("prediction").isNull())
        .alias("n_null_prediction"),
        F.count_if(has_both & pos & says_pos).alias("tp"),
        F.count_if(has_both & ~pos & says_pos).alias("fp"),
        F.count_if(has_both & pos & ~says_pos).alias("fn"),
        F.count_if(has_both & ~pos & ~says_pos).alias("tn"))


def validation_report(log: DataFrame, runs: DataFrame, late_after: str = "1 hour") -> DataFrame:
    """Per run, over raw rows: rows, re-deliveries (rows minus distinct
    row_no), NULL labels and predictions, values other than 0.0/1.0, rows
    ingested more than ``late_after`` after scoring, and whether the run is in
    the registry. Nothing is dropped from the log."""
    def bad(c: str) -> Column:
        return F.col(c).isNotNull() & ~F.col(c).isin(0.0, 1.0)

    per_run = log.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("row_no").alias("_distinct"),
        F.count_if(F.col("label").isNull()).alias("n_null_label"),
        F.count_if(F.col("prediction").isNull()).alias("n_null_prediction"),
        F.count_if(bad("label") | bad("prediction")).alias("n_bad_value"),
        F.count_if(F.col("ingested_at") > F.col("scored_at") + F.expr(f"INTERVAL {late_after}"))
        .alias("n_late"))
    registry = runs.select("run_id").distinct().withColumn("registered", F.lit(True))
    return (per_run.join(registry, "run_id", "left")
            .select("run_id", "n_rows", (F.col("n_rows") - F.col("_distinct")).alias("n_redelivered"),
                    "n_null_label", "n_null_prediction", "n_bad_value", "n_late",
                    F.coalesce(F.col("registered"), F.lit(False)).alias("registered")))


def score_stats_by_label(log: DataFrame) -> DataFrame:
    """Per (run, label), NULL label one group: rows, mean and sample stddev of
    the non-NULL probabilities."""
    return log.groupBy("run_id", "label").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("probability").alias("avg_probability"),
        F.stddev_samp("probability").alias("stddev_probability"))


def utc_hour(ts: Column | str) -> Column:
    """The start of the UTC hour holding ``ts``, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.floor(F.unix_seconds(t) / 3600) * 3600)


def hourly_metrics(log: DataFrame, time_col: str = "scored_at") -> DataFrame:
    """Confusion counts and hard areas per run and hour of ``time_col`` (UTC)."""
    hour = utc_hour(time_col).alias("hour")
    return hard_metrics(log, ["run_id", hour]).select(
        "run_id", "hour", "tp", "fp", "fn", "tn", "area_under_roc", "area_under_pr")


def calibration_bins(log: DataFrame, bins: int = 10) -> DataFrame:
    """Per run and equal-width probability bin (0 .. bins-1, probability 1.0
    in the last): rows, mean predicted probability and observed share of
    label 1.0, over rows with a label and a probability."""
    rows = log.where(F.col("label").isNotNull() & F.col("probability").isNotNull())
    b = F.least(F.greatest(F.floor(F.col("probability") * bins), F.lit(0)), F.lit(bins - 1))
    return rows.groupBy("run_id", b.cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("probability").alias("mean_probability"),
        F.avg((F.col("label") == 1.0).cast("double")).alias("positive_rate"))


def lateness_profile(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per run, over raw rows: rows, and the delay from scoring to ingestion in
    seconds: approximate median and 99th percentile (rank error about
    1/accuracy, fixed-size sketches) and the exact maximum."""
    delay = (F.unix_micros(F.col("ingested_at")) - F.unix_micros(F.col("scored_at"))) / 1e6
    return log.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.percentile_approx(delay, 0.5, accuracy).alias("median_delay_s"),
        F.percentile_approx(delay, 0.99, accuracy).alias("p99_delay_s"),
        F.max(delay).alias("max_delay_s"))


def threshold_sweep(log: DataFrame, steps: int = 20) -> DataFrame:
    """Per run and threshold t = 0, 1/steps, ..., 1: tp, fp, fn, tn when rows
    with probability >= t are called positive (label 1.0 positive), with
    precision (NULL when nothing is called positive), recall (NULL without
    positives) and F1 (NULL unless both are defined and not both 0). One
    aggregation of conditional counts per run; no window."""
    rows = log.where(F.col("label").isNotNull() & F.col("probability").isNotNull())
    pos = F.col("label") == 1.0
    aggs = [F.count_if(pos).alias("_p"), F.count_if(~pos).alias("_n")]
    entries = []
    for k in range(steps + 1):
        called = F.col("probability") >= F.lit(k / steps)
        aggs += [F.count_if(pos & called).alias(f"tp{k}"), F.count_if(~pos & called).alias(f"fp{k}")]
        entries.append(F.struct(F.lit(k / steps).alias("threshold"), F.col(f"tp{k}").alias("tp"),
                                F.col(f"fp{k}").alias("fp")))
    per_run = rows.groupBy("run_id").agg(*aggs).select(
        "run_id", "_p", "_n", F.inline(F.array(*entries)))
    out = per_run.select(
        "run_id", "threshold", "tp", "fp", (F.col("_p") - F.col("tp")).alias("fn"),
        (F.col("_n") - F.col("fp")).alias("tn"))
    precision = F.when(F.col("tp") + F.col("fp") > 0,
                       F.col("tp") / (F.col("tp") + F.col("fp")))
    recall = F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn")))
    out = out.withColumns({"precision": precision, "recall": recall})
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")))
    return out.withColumn("f1", f1)


def calibration_drift(log: DataFrame) -> DataFrame:
    """Per run: its first and last month of scoring (UTC, as the month's first
    day), their rows, the gap between mean probability and observed positive
    rate in each, and drift = gap_last - gap_first, over rows with a label and
    a probability. Rows are reduced to one per run and month before runs are
    gathered."""
    gap = F.avg("probability") - F.avg((F.col("label") == 1.0).cast("double"))
    months = (log.where(F.col("label").isNotNull() & F.col("probability").isNotNull())
              .groupBy("run_id", F.trunc(utc_day("scored_at"), "month").alias("month"))
              .agg(F.count(F.lit(1)).alias("n"), gap.alias("gap")))
    return months.groupBy("run_id").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"),
        F.min_by("n", "month").alias("n_first"), F.max_by("n", "month").alias("n_last"),
        F.min_by("gap", "month").alias("gap_first"), F.max_by("gap", "month").alias("gap_last"),
    ).withColumn("drift", F.col("gap_last") - F.col("gap_first"))


def metric_intervals(log: DataFrame, share: float = 0.95, resamples: int = RESAMPLES,
                     seed: int = 0) -> DataFrame:
    """Per run: rows, both hard-prediction areas and the bounds between which
    ``share`` of their values lie when the run's rows are drawn anew with
    replacement.

    The areas depend on the four confusion counts alone, and the counts of n
    rows drawn with replacement follow a multinomial distribution. So the log is
    read once to count, and every run is drawn ``resamples`` times from its
    counts, the same way each time."""
    cells = ["tp", "fp", "fn", "tn"]
    counts = hard_metrics(log, ["run_id"])

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for runs in batches:
            for run in runs.itertuples():
                held = np.array([run.tp, run.fp, run.fn, run.tn])
                drawn = np.random.default_rng([seed, abs(int(run.run_id))]).multinomial(
                    run.n_rows, held / run.n_rows, resamples)
                yield pd.DataFrame(drawn, columns=cells).assign(run_id=run.run_id)

    drawn = with_hard_areas(counts.select("run_id", "n_rows", *cells).mapInPandas(
        draw, "tp long, fp long, fn long, tn long, run_id long"))
    ends = [(1 - share) / 2, (1 + share) / 2]
    bounds = drawn.groupBy("run_id").agg(F.percentile("area_under_roc", ends).alias("roc"),
                                         F.percentile("area_under_pr", ends).alias("pr"))
    return counts.join(bounds, "run_id").select(
        "run_id", F.col("n_rows").alias("n"), "area_under_roc", F.col("roc")[0].alias("roc_low"),
        F.col("roc")[1].alias("roc_high"), "area_under_pr", F.col("pr")[0].alias("pr_low"),
        F.col("pr")[1].alias("pr_high"))


def setting_effects(metrics: DataFrame, runs: DataFrame, settings: str = "params") -> DataFrame:
    """Per model, dataset, model setting and its value: runs and their mean
    areas. Every numeric field of the struct column ``settings`` is a setting;
    a NULL field is none."""
    fields = [f.name for f in runs.schema[settings].dataType if isinstance(f.dataType, T.NumericType)]
    entries = F.array(*[F.struct(F.lit(f).alias("setting"), F.col(f"{settings}.`{f}`").cast("double").alias("value"))
                        for f in fields])
    return (metrics.join(runs.select("run_id", F.inline(entries)).where("value is not null"), "run_id")
            .groupBy("model_name", "dataset", "setting", "value")
            .agg(F.count(F.lit(1)).alias("n_runs"), F.avg("area_under_roc").alias("mean_area_under_roc"),
                 F.avg("area_under_pr").alias("mean_area_under_pr")))


def utc_day(ts: Column | str) -> Column:
    """The UTC date of ``ts``, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def daily_summaries(log: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """Per run and UTC day: n_rows with a probability and a quantile sketch of
    these. A sketch holds a few times ``size`` numbers at most."""
    return (log.where(F.col("probability").isNotNull()).groupBy("run_id", utc_day("scored_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.kll_sketch_agg_double("probability", size).alias("sketch")))


def period_quantiles(summaries: DataFrame, period: Column, shares: dict[str, float]) -> DataFrame:
    """Quantiles of the probabilities per run and ``period``, an expression over
    the ``day`` of :func:`daily_summaries`, from these summaries alone. For a
    sketch size of 1000 ranks are off by less than 0.5% of the rows."""
    merged = summaries.groupBy("run_id", period).agg(
        F.sum("n_rows").alias("n_rows"), F.kll_merge_agg_double("sketch").alias("_sketch"))
    return merged.select("*", *[F.kll_sketch_get_quantile_double("_sketch", F.lit(share)).alias(name)
                                for name, share in shares.items()]).drop("_sketch")
