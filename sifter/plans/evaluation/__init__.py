"""Evaluation queries over stored model scores (``scored_rows``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sifter.functions.scores import softmax
from sifter.functions.text import tokens
from sifter.operators import metrics as M
from sifter.operators.intervals import with_intervals
from sifter.operators.isotonic import calibrate, fit_isotonic
from sifter.operators.ordering import with_running
from sifter.plans.corpus import clean_posts
from sifter.sources import scores as S
from sifter.sources.tables import written

RUN = ["run"]


def predict_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arg max class of every scored post, 0 on ties."""
    return S.with_predictions(S.read_scores(spark, data_dir)).select(
        "run", "post_id", "split", "predicted")


def softmax_probs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class probabilities and p1 of every scored post."""
    return S.with_predictions(S.read_scores(spark, data_dir)).select(
        "run", "post_id", "split", softmax("logits").alias("probs"), "p1")


def example_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-entropy of each scored post with a 0/1 label."""
    return S.with_loss(S.labelled(S.read_scores(spark, data_dir))).select(
        "run", "post_id", "split", "label", "loss")


def batch_losses(rows: DataFrame, batch_size: int = 32) -> DataFrame:
    """Per run: rows in post_id order cut into batches; mean of batch means
    (as a training loop reports it) beside the plain example mean."""
    pos = with_running(rows.select("run", "post_id", "loss"), RUN, ["post_id"])
    per_batch = pos.groupBy("run", F.floor(F.col("pos") / batch_size).alias("batch_id")).agg(
        F.avg("loss").alias("m"), F.count(F.lit(1)).alias("n"), F.sum("loss").alias("s"))
    return per_batch.groupBy("run").agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_batches"),
        F.avg("m").alias("batch_mean"), (F.sum("s") / F.sum("n")).alias("example_mean"))


def batch_mean_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dev validation loss per run: mean of batch means and example mean."""
    rows = example_loss(spark, data_dir).where(F.col("split") == "dev")
    return batch_losses(rows)


def dev_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.dev_rows(S.read_scores(spark, data_dir))


def class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and class: tp, fp, fn, precision, recall, F1 on dev."""
    return M.class_counts(dev_eval(spark, data_dir), RUN)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dev rows by (label, predicted) per run, all four cells present."""
    return M.confusion(dev_eval(spark, data_dir), RUN)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of p1 on dev per run, ties counting one half."""
    return M.roc_auc(dev_eval(spark, data_dir), RUN)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points (threshold, tpr, fpr) at every distinct dev p1 per run."""
    return M.roc_curve(dev_eval(spark, data_dir), RUN)


def threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-1 metrics at thresholds 0.05 .. 0.95 per run on dev."""
    return M.threshold_metrics(dev_eval(spark, data_dir), RUN)


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-bin reliability table per run on dev."""
    return M.calibration(dev_eval(spark, data_dir), RUN)


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs ranked by dev class-1 F1, then validation loss, then name."""
    f1 = class_metrics(spark, data_dir).where(F.col("class") == 1).select(
        "run", F.col("f1").alias("f1_1"))
    loss = batch_mean_loss(spark, data_dir).select("run", F.col("batch_mean").alias("loss"))
    # One row per run: the ranking window runs over the run list only.
    order = Window.orderBy(F.desc("f1_1"), F.asc("loss"), F.asc("run"))
    return f1.join(loss, "run").withColumn("rank", F.row_number().over(order).cast("int"))


def metrics_without_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dev metrics per run and class after removing posts that are train documents."""
    rows = dev_eval(spark, data_dir)
    train_ids = clean_posts(spark, data_dir).where(F.col("split") == "train") \
        .select("post_id").distinct()
    leaked = rows.join(train_ids, "post_id", "left_semi")
    removed = leaked.groupBy("run").agg(F.count(F.lit(1)).alias("n_removed"))
    kept = rows.join(train_ids, "post_id", "left_anti")
    m = M.class_counts(kept, RUN)
    return (m.join(removed, "run", "left")
            .select("run", "class", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
                    "tp", "fp", "fn", "precision", "recall", "f1"))


def predictions_probs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dev predictions with p1, written with one folder per run."""
    dev = S.read_scores(spark, data_dir).where(F.col("split") == "dev")
    out = S.with_predictions(dev).select("run", "post_id", "label", "p1", "predicted")
    return written(out, out_dir, "predictions-probs", by="run")


def predictions_slim(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Test submission per run: post_id and predicted only, written with one folder per run."""
    test = S.read_scores(spark, data_dir).where(F.col("split") == "test")
    out = S.with_predictions(test).select("run", "post_id", "predicted")
    return written(out, out_dir, "predictions-slim", by="run")


def full_predictions(docs: DataFrame, scores: DataFrame) -> DataFrame:
    """Dev documents with every column plus the predicted class of each run,
    attached by post_id."""
    dev_docs = docs.where(F.col("split") == "dev").select(
        "post_id", "text", "label", "lang", "thread_id", "posted_at")
    dev_scores = S.with_predictions(scores.where(F.col("split") == "dev")).select(
        "run", "post_id", "predicted")
    return dev_docs.join(dev_scores, "post_id").select(
        "run", "post_id", "text", "label", "lang", "thread_id", "posted_at", "predicted")


def predictions_full(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Evaluation output: dev documents plus each run's predicted class, one folder per run."""
    out = full_predictions(clean_posts(spark, data_dir), S.read_scores(spark, data_dir))
    return written(out, out_dir, "predictions-full", by="run")


def run_metrics(rows: DataFrame, batch_size: int = 32) -> DataFrame:
    """Long metric table (run, metric, class, value): precision, recall and f1
    per class, and the mean-of-batch-means loss with class null."""
    m = M.class_counts(rows, RUN)
    per_class = m.select("run", F.explode(F.array(*[
        F.struct(F.lit(name).alias("metric"), F.col("class").alias("class"),
                 F.col(name).cast("double").alias("value"))
        for name in ("precision", "recall", "f1")])).alias("x")).select("run", "x.*")
    loss = batch_losses(S.with_loss(rows), batch_size).select(
        "run", F.lit("loss").alias("metric"), F.lit(None).cast("int").alias("class"),
        F.col("batch_mean").alias("value"))
    return per_class.unionByName(loss)


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """McNemar's statistic and both class-1 F1 for every two runs, over the dev posts both scored.

    Posts with the same outcome in every run are counted together first, so
    pairs of runs are formed per distinct outcome pattern, not per post.
    """
    outcome = F.struct("run", "label", "predicted")
    patterns = dev_eval(spark, data_dir).groupBy("post_id").agg(
        F.sort_array(F.collect_list(outcome)).alias("runs")).groupBy("runs").agg(F.count(F.lit(1)).alias("posts"))
    pairs = patterns.select("posts", "runs", F.explode("runs").alias("a")) \
        .select("posts", "a", F.explode("runs").alias("b")).where("a.run < b.run")
    right_a, right_b = F.expr("a.label = a.predicted"), F.expr("b.label = b.predicted")

    def posts(condition) -> F.Column:
        return F.sum(F.when(condition, F.col("posts")).otherwise(0))

    def f1(side: str) -> F.Column:
        hits = 2 * posts(F.expr(f"{side}.label = 1 AND {side}.predicted = 1"))
        return M.safe_ratio(hits, hits + posts(F.expr(f"{side}.label != {side}.predicted")))

    only_a, only_b = F.col("only_a"), F.col("only_b")
    return pairs.groupBy(F.col("a.run").alias("run_a"), F.col("b.run").alias("run_b")).agg(
        F.sum("posts").alias("n"), posts(right_a & ~right_b).alias("only_a"),
        posts(~right_a & right_b).alias("only_b"), f1("a").alias("f1_a"), f1("b").alias("f1_b")) \
        .withColumn("statistic", F.when(only_a + only_b > 0, (only_a - only_b) ** 2 / (only_a + only_b)))


def best_thresholds(rows: DataFrame) -> DataFrame:
    """Per run the p1 threshold with the highest class-1 F1 (the largest on ties) and that F1.

    Every distinct p1 is tried. A run without a positive row gets 0.5 and no F1.
    """
    total = Window.partitionBy("run")
    levels = M.score_levels(rows, RUN).select(
        "run", "p1", (F.sum("pos").over(total) - F.col("pos_below")).alias("tp"),
        (F.sum("neg").over(total) - F.col("neg_below")).alias("fp"), F.sum("pos").over(total).alias("positives"))
    f1 = 2 * F.col("tp") / (F.col("tp") + F.col("fp") + F.col("positives"))
    best = levels.groupBy("run").agg(F.max(F.when(F.col("positives") > 0, F.struct(f1.alias("f1"), "p1"))).alias("best"))
    return best.select("run", F.coalesce("best.p1", F.lit(0.5)).alias("threshold"), F.col("best.f1").alias("dev_f1"))


def tuned_test_predictions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Test predictions of each run at its best dev threshold.

    The files, one folder per run, hold post_id and predicted only.
    """
    tuned = best_thresholds(dev_eval(spark, data_dir))
    test = S.with_predictions(S.read_scores(spark, data_dir).where(F.col("split") == "test"))
    threshold = F.coalesce("threshold", F.lit(0.5))
    out = written(test.join(tuned, "run", "left").select(
        "run", "post_id", threshold.alias("threshold"), "dev_f1", "p1",
        (F.col("p1") >= threshold).cast("int").alias("predicted")), None, "tuned-predictions")
    written(out.select("run", "post_id", "predicted"), out_dir, "tuned-submission", by="run")
    return out


def term_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and term: its dev documents by label and predicted class, and their error rate."""
    docs = full_predictions(clean_posts(spark, data_dir), S.read_scores(spark, data_dir))
    # A document's terms are split once for all runs that scored it.
    scored = docs.groupBy("post_id").agg(F.first("text").alias("text"), F.first("label").alias("label"),
                                         F.collect_list(F.struct("run", "predicted")).alias("runs"))
    found = scored.select("label", "runs", F.explode(F.array_distinct(tokens("text"))).alias("term")) \
        .select("label", "term", F.inline("runs"))
    cells = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
    counts = found.groupBy("run", "term").agg(*[
        F.count_if((F.col("label") == label) & (F.col("predicted") == predicted)).alias(name)
        for name, (label, predicted) in cells.items()])
    return counts.withColumn("error_rate", F.expr("(fp + fn) / (tp + fp + fn + tn)"))


def error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-1 metrics of each run by language and day, with all subtotals.

    The rows are counted once by run, language and day; the levels add up these
    counts. Posts without a language are a group of their own.
    """
    rows = full_predictions(clean_posts(spark, data_dir), S.read_scores(spark, data_dir)) \
        .withColumn("day", F.to_date("posted_at"))
    pred, label = F.col("predicted") == 1, F.col("label") == 1
    counted = rows.groupBy("run", "lang", "day").agg(
        F.count("*").alias("n"), F.count_if(pred & label).alias("tp"), F.count_if(pred & ~label).alias("fp"),
        F.count_if(label & ~pred).alias("fn"))
    run, lang, day = F.col("run"), F.col("lang"), F.col("day")
    sums = counted.groupingSets([[run], [run, lang], [run, day], [run, lang, day]], run, lang, day).agg(
        F.grouping_id().alias("left_out"), *[F.sum(c).alias(c) for c in ("n", "tp", "fp", "fn")])
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    level = F.element_at(F.array(*map(F.lit, ("lang_day", "lang", "day", "all"))), (F.col("left_out") + 1).cast("int"))
    return sums.select("run", level.alias("level"), "lang", "day", "n", "tp", "fp", "fn",
                       M.safe_ratio(tp, tp + fp).alias("precision"), M.safe_ratio(tp, tp + fn).alias("recall"),
                       M.safe_ratio(2 * tp, 2 * tp + fp + fn).alias("f1"))


def metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-1 precision, recall and F1 of each run on dev with their 95% confidence intervals."""
    rows = dev_eval(spark, data_dir)
    sizes = rows.groupBy("run").agg(F.count("*").alias("n"))
    return with_intervals(M.class_counts(rows, RUN, classes=(1,)).join(sizes, "run"), "run")


def calibrated_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-1 scores of test posts as probabilities, by isotonic regression on each run's dev rows."""
    scores = S.read_scores(spark, data_dir)
    test = S.with_predictions(scores.where(F.col("split") == "test")).select("run", "post_id", "p1")
    return calibrate(test, fit_isotonic(S.dev_rows(scores), "run"), "run")
