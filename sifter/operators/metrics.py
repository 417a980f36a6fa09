"""Classification metrics as single-pass aggregations over scored rows.

Every metric is a grouped aggregation with map-side partial aggregation;
none collects rows to the driver. Rank-based metrics (ROC) use the
range-wise running sums of :mod:`sifter.operators.ordering`, so one run's rows
are never ordered in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sifter.operators.ordering import with_running


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, 0 when the denominator is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num / den)


def class_counts(rows: DataFrame, group: list[str], classes=(0, 1)) -> DataFrame:
    """Per group and class: tp, fp, fn, precision, recall, f1."""
    pred, label = F.col("predicted"), F.col("label")
    aggs = []
    for c in classes:
        aggs += [F.count_if((pred == c) & (label == c)).alias(f"tp{c}"),
                 F.count_if((pred == c) & (label != c)).alias(f"fp{c}"),
                 F.count_if((label == c) & (pred != c)).alias(f"fn{c}")]
    wide = rows.groupBy(*group).agg(*aggs)
    per_class = F.explode(F.array(*[
        F.struct(F.lit(c).alias("class"), F.col(f"tp{c}").alias("tp"),
                 F.col(f"fp{c}").alias("fp"), F.col(f"fn{c}").alias("fn"))
        for c in classes]))
    long = wide.select(*group, per_class.alias("m")).select(*group, "m.*")
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return long.select(
        *group, F.col("class").cast("int").alias("class"), "tp", "fp", "fn",
        safe_ratio(tp, tp + fp).alias("precision"),
        safe_ratio(tp, tp + fn).alias("recall"),
        safe_ratio(2 * tp, 2 * tp + fp + fn).alias("f1"))


def confusion(rows: DataFrame, group: list[str], classes=(0, 1)) -> DataFrame:
    """Counts by (label, predicted) with every combination present."""
    combos = [(a, b) for a in classes for b in classes]
    wide = rows.groupBy(*group).agg(*[
        F.count_if((F.col("label") == a) & (F.col("predicted") == b)).alias(f"n{a}_{b}")
        for a, b in combos])
    cells = F.explode(F.array(*[
        F.struct(F.lit(a).alias("label"), F.lit(b).alias("predicted"), F.col(f"n{a}_{b}").alias("n"))
        for a, b in combos]))
    return wide.select(*group, cells.alias("c")).select(
        *group, F.col("c.label").cast("int").alias("label"),
        F.col("c.predicted").cast("int").alias("predicted"), F.col("c.n").alias("n"))


def score_levels(rows: DataFrame, group: list[str], score: str = "p1") -> DataFrame:
    """Positives and negatives per distinct score value, with the counts of
    each class scored strictly lower (running sums in score order)."""
    levels = rows.groupBy(*group, score).agg(
        F.count_if(F.col("label") == 1).alias("pos"),
        F.count_if(F.col("label") == 0).alias("neg"))
    return with_running(levels, group, [score],
                        values={"pos_below": F.col("pos"), "neg_below": F.col("neg")},
                        position=None)


def roc_auc(rows: DataFrame, group: list[str], score: str = "p1") -> DataFrame:
    """Mann-Whitney AUC: share of (positive, negative) pairs ranked right, ties half."""
    lv = score_levels(rows, group, score)
    agg = lv.groupBy(*group).agg(
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
        F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("_wins"))
    return agg.select(
        *group, "n_pos", "n_neg",
        F.when((F.col("n_pos") == 0) | (F.col("n_neg") == 0), F.lit(None).cast("double"))
        .otherwise(F.col("_wins") / (F.col("n_pos") * F.col("n_neg"))).alias("auc"))


def roc_curve(rows: DataFrame, group: list[str], score: str = "p1") -> DataFrame:
    """(threshold, tpr, fpr) at each distinct score; rates count scores >= threshold."""
    lv = score_levels(rows, group, score)
    tot = Window.partitionBy(*group)
    n_pos, n_neg = F.sum("pos").over(tot), F.sum("neg").over(tot)
    return lv.select(
        *group, F.col(score).alias("threshold"),
        F.when(n_pos == 0, F.lit(None).cast("double"))
        .otherwise((n_pos - F.col("pos_below")) / n_pos).alias("tpr"),
        F.when(n_neg == 0, F.lit(None).cast("double"))
        .otherwise((n_neg - F.col("neg_below")) / n_neg).alias("fpr"))


THRESHOLDS = [round(0.05 * k, 2) for k in range(1, 20)]


def threshold_metrics(rows: DataFrame, group: list[str], thresholds=THRESHOLDS,
                      score: str = "p1") -> DataFrame:
    """Class-1 tp, fp, fn, precision, recall, f1 when predicting 1 at score >= t."""
    s, label = F.col(score), F.col("label")
    aggs = [F.count_if(label == 1).alias("_pos")]
    for i, t in enumerate(thresholds):
        aggs += [F.count_if((s >= t) & (label == 1)).alias(f"tp{i}"),
                 F.count_if((s >= t) & (label != 1)).alias(f"fp{i}")]
    wide = rows.groupBy(*group).agg(*aggs)
    cells = F.explode(F.array(*[
        F.struct(F.lit(t).cast("double").alias("threshold"), F.col(f"tp{i}").alias("tp"),
                 F.col(f"fp{i}").alias("fp"), (F.col("_pos") - F.col(f"tp{i}")).alias("fn"))
        for i, t in enumerate(thresholds)]))
    long = wide.select(*group, cells.alias("c")).select(*group, "c.*")
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return long.select(*group, "threshold", "tp", "fp", "fn",
                       safe_ratio(tp, tp + fp).alias("precision"),
                       safe_ratio(tp, tp + fn).alias("recall"),
                       safe_ratio(2 * tp, 2 * tp + fp + fn).alias("f1"))


def calibration(rows: DataFrame, group: list[str], bins: int = 10, score: str = "p1") -> DataFrame:
    """Observed positive rate against mean score in equal-width score bins."""
    b = F.least(F.floor(F.col(score) * bins), F.lit(bins - 1)).cast("int")
    return rows.groupBy(*group, b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(score).alias("mean_p1"),
        F.avg((F.col("label") == 1).cast("double")).alias("positive_rate"))
