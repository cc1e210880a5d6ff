"""Binary-classification metrics as column expressions.

Areas "from hard predictions" treat the 0/1 prediction as the score, so each
curve has a single operating point. With recall R = TP/(TP+FN), false
positive rate FPR = FP/(FP+TN), prevalence pi = (TP+FN)/N and precision
P = TP/(TP+FP) (P = pi when nothing is predicted positive):

    area_under_roc = (1 + R - FPR) / 2
    area_under_pr  = R*P + (1 - R)*(P + pi) / 2

Both are 0.0 when there are no positive labels and 1.0 when there are no
negative labels. These equal the areas Spark's BinaryClassificationEvaluator
reports when it is given the prediction column as raw prediction.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def confusion_aggregates(label: Column | str = "label",
                         prediction: Column | str = "prediction",
                         positive: float = 1.0) -> list[Column]:
    """Aggregates tp, fp, fn, tn: label == positive is a positive, prediction
    == positive a predicted positive; any other non-NULL value is negative."""
    lab, pred = _col(label), _col(prediction)
    is_pos = lab == F.lit(positive)
    says_pos = pred == F.lit(positive)
    return [
        F.count_if(is_pos & says_pos).alias("tp"),
        F.count_if(~is_pos & says_pos).alias("fp"),
        F.count_if(is_pos & ~says_pos).alias("fn"),
        F.count_if(~is_pos & ~says_pos).alias("tn"),
    ]


def hard_roc_area(tp: Column | str = "tp", fp: Column | str = "fp",
                  fn: Column | str = "fn", tn: Column | str = "tn") -> Column:
    """ROC area of one operating point, from confusion counts."""
    tp, fp, fn, tn = (_col(c).cast("double") for c in (tp, fp, fn, tn))
    pos, neg = tp + fn, fp + tn
    recall = tp / pos
    fpr = fp / neg
    return (F.when(pos == 0, F.lit(0.0))
            .when(neg == 0, F.lit(1.0))
            .otherwise((F.lit(1.0) + recall - fpr) / 2))


def hard_pr_area(tp: Column | str = "tp", fp: Column | str = "fp",
                 fn: Column | str = "fn", tn: Column | str = "tn") -> Column:
    """Precision-recall area of one operating point, from confusion counts."""
    tp, fp, fn, tn = (_col(c).cast("double") for c in (tp, fp, fn, tn))
    pos, neg = tp + fn, fp + tn
    n = pos + neg
    recall = tp / pos
    prevalence = pos / n
    precision = F.when(tp + fp == 0, prevalence).otherwise(tp / (tp + fp))
    area = recall * precision + (F.lit(1.0) - recall) * (precision + prevalence) / 2
    return (F.when(pos == 0, F.lit(0.0))
            .when(neg == 0, F.lit(1.0))
            .otherwise(area))


def with_hard_areas(counts):
    """Add area_under_roc and area_under_pr to a DataFrame holding tp, fp, fn, tn."""
    return counts.withColumns({
        "area_under_roc": hard_roc_area(),
        "area_under_pr": hard_pr_area(),
    })
