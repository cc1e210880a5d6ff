"""Ranking metrics from scores: exact ROC and precision-recall areas, and an
approximate ROC area from a bounded number of thresholds.

Rows are first collapsed to one point per (group, distinct score) with
positive and negative counts; partial aggregation makes that cheap even for a
group holding most rows. Running totals over the points in descending score
order come from :func:`tabulark.operators.running.running_totals`, so no group
has to fit in one task. Both areas are then plain sums over the points:

    ROC = 1 - (sum pos_t * cum_neg_t - 0.5 * sum pos_t * neg_t) / (P * N)
    PR  = (1 / P) * sum pos_t * (prec_t + prec_before_t) / 2

where cum_* count rows scoring at least t, prec_t = cum_pos_t / (cum_pos_t +
cum_neg_t) and prec_before_t is the precision at the previous (higher)
threshold, or prec_t at the first one (the curve starts at recall 0).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from tabulark.operators.running import rank_within_groups, running_totals


def score_points(scored: DataFrame, group_cols: Sequence[str], score: str = "probability",
                 label: str = "label", positive: float = 1.0) -> DataFrame:
    """One row per group and distinct non-NULL score with counts pos and neg,
    over rows whose label and score are not NULL."""
    rows = scored.where(F.col(label).isNotNull() & F.col(score).isNotNull())
    return rows.groupBy(*group_cols, score).agg(
        F.count_if(F.col(label) == positive).alias("pos"),
        F.count_if(F.col(label) != positive).alias("neg"))


def _areas(points: DataFrame, group_cols: Sequence[str], order) -> DataFrame:
    cum = running_totals(points, group_cols, order, ["pos", "neg"], ["cum_pos", "cum_neg"])
    pos, neg = F.col("pos").cast("double"), F.col("neg").cast("double")
    cp, cn = F.col("cum_pos").cast("double"), F.col("cum_neg").cast("double")
    prec = cp / (cp + cn)
    before_p, before_n = cp - pos, cn - neg
    prec_before = F.when(before_p + before_n == 0, prec).otherwise(before_p / (before_p + before_n))
    sums = cum.groupBy(*group_cols).agg(
        F.sum("pos").cast("double").alias("P"), F.sum("neg").cast("double").alias("N"),
        F.sum(pos * cn).alias("s_pos_cumneg"), F.sum(pos * neg).alias("s_pos_neg"),
        F.sum(pos * (prec + prec_before) / 2).alias("s_pr"),
        F.sum(F.col("pos") + F.col("neg")).alias("n_rows"))
    roc = F.lit(1.0) - (F.col("s_pos_cumneg") - 0.5 * F.col("s_pos_neg")) / (F.col("P") * F.col("N"))
    return sums.select(
        *group_cols, "n_rows",
        F.when((F.col("P") > 0) & (F.col("N") > 0), roc).alias("area_under_roc"),
        F.when(F.col("P") > 0, F.col("s_pr") / F.col("P")).alias("area_under_pr"))


def ranking_areas(scored: DataFrame, group_cols: Sequence[str], score: str = "probability",
                  label: str = "label", positive: float = 1.0) -> DataFrame:
    """Per group: n_rows used, exact ROC area (ties count one half; NULL unless
    both classes occur) and trapezoidal precision-recall area (NULL without
    positives), ranking rows by ``score``."""
    points = score_points(scored, group_cols, score, label, positive)
    return _areas(points, group_cols, [-F.col(score)])


def approximate_roc_area(scored: DataFrame, group_cols: Sequence[str], score: str = "probability",
                         label: str = "label", positive: float = 1.0,
                         thresholds: int = 1000) -> DataFrame:
    """Per group: n_rows and the ROC area over at most ``thresholds`` scores.

    Half of the thresholds are evenly ranked scores of the positives, half of
    the negatives, so they lie where the rows are, however close together the
    scores. Both come from quantile sketches of fixed size in one aggregation;
    the area is off by at most about 1 / (thresholds / 2). NULL unless both
    classes occur."""
    half = thresholds // 2
    ranks = F.array(*[F.lit((i + 0.5) / half) for i in range(half)])
    is_pos = F.col(label) == positive
    rows = scored.where(F.col(label).isNotNull() & F.col(score).isNotNull())
    drawn = rows.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.percentile_approx(F.when(is_pos, F.col(score)), ranks, 20 * half).alias("_pos"),
        F.percentile_approx(F.when(~is_pos, F.col(score)), ranks, 20 * half).alias("_neg"))
    entries = F.concat(*[
        F.transform(F.coalesce(F.col(c), F.array().cast("array<double>")),
                    lambda s: F.struct(s.cast("double").alias("s"), F.lit(p).alias("p")))
        for c, p in (("_pos", 1), ("_neg", 0))])
    points = (drawn.select(*group_cols, "n_rows", F.inline(entries))
              .groupBy(*group_cols, "n_rows", "s")
              .agg(F.sum("p").alias("pos"), F.sum(1 - F.col("p")).alias("neg")))
    # A group has at most ``thresholds`` points.
    above = Window.partitionBy(*group_cols).orderBy(F.col("s").desc()).rowsBetween(
        Window.unboundedPreceding, 0)
    lost = F.col("pos") * (F.sum("neg").over(above) - F.col("neg") / 2)
    sums = (points.withColumn("_lost", lost).groupBy(*group_cols, "n_rows")
            .agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"), F.sum("_lost").alias("_lost")))
    return sums.select(*group_cols, "n_rows",
                       F.when((F.col("P") > 0) & (F.col("N") > 0),
                              1 - F.col("_lost") / (F.col("P") * F.col("N"))).alias("area_under_roc"))


def lift_by_decile(scored: DataFrame, group_cols: Sequence[str], score: str = "probability",
                   label: str = "label", tie_break: str = "row_no", positive: float = 1.0,
                   parts: int = 10) -> DataFrame:
    """Per group and tenth of its rows ranked by descending score (ties by
    ascending ``tie_break``): rows, positives, positive rate, lift (rate over
    the group's rate) and cumulative lift of the top tenths so far. Ranks come
    from :func:`rank_within_groups`, so a large group is spread over tasks;
    the cumulative step sees ``parts`` rows per group."""
    rows = scored.where(F.col(label).isNotNull() & F.col(score).isNotNull()).select(
        *group_cols, score, label, tie_break)
    ranked = rank_within_groups(rows, group_cols,
                                [-F.col(score), F.col(tie_break)], "_rank")
    sizes = rows.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"),
                                         F.count_if(F.col(label) == positive).alias("_p"))
    part = (F.floor((F.col("_rank") - 1) * parts / F.col("_n")) + 1).cast("int")
    per = (ranked.join(sizes, list(group_cols))
           .groupBy(*group_cols, part.alias("decile"))
           .agg(F.count(F.lit(1)).alias("n_rows"),
                F.count_if(F.col(label) == positive).alias("n_positive"),
                F.first("_n").alias("_n"), F.first("_p").alias("_p")))
    so_far = Window.partitionBy(*group_cols).orderBy("decile").rowsBetween(
        Window.unboundedPreceding, 0)
    rate = F.col("_p") / F.col("_n")
    return per.select(
        *group_cols, "decile", "n_rows", "n_positive",
        (F.col("n_positive") / F.col("n_rows")).alias("positive_rate"),
        F.when(F.col("_p") > 0, F.col("n_positive") / F.col("n_rows") / rate).alias("lift"),
        F.when(F.col("_p") > 0, F.sum("n_positive").over(so_far) / F.sum("n_rows").over(so_far)
               / rate).alias("cumulative_lift"))

