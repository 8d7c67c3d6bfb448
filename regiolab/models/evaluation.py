"""Scores of held-out predictions, each one aggregate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiolab.operators.correlation import average_rank


def accuracy(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> float:
    row = pred.agg(F.avg((F.col(label) == F.col(prediction)).cast("double")).alias("a")).first()
    return float(row.a) if row and row.a is not None else float("nan")


def r2(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> float:
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    row = pred.agg(
        F.sum((y - p) * (y - p)).alias("sse"), F.var_pop(y).alias("v"), F.count(F.lit(1)).alias("n")
    ).first()
    if not row or not row.n:
        return float("nan")
    sst = (row.v or 0.0) * row.n
    if sst == 0:
        return 0.0 if row.sse == 0 else float("-inf")
    return 1.0 - row.sse / sst


def score(pred: DataFrame, task: str) -> float:
    """Accuracy for classifiers, R2 for regressors."""
    return accuracy(pred) if task == "classification" else r2(pred)


def regression_metrics(pred: DataFrame, group: str = "model", label: str = "estimated", prediction: str = "prediction") -> DataFrame:
    """Per group: n, R2 (4 places, NULL when the target is constant), MAE, MSE."""
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    out = pred.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((y - p) * (y - p)).alias("_sse"),
        (F.var_pop(y) * F.count(F.lit(1))).alias("_sst"),
        F.avg(F.abs(y - p)).alias("mae"),
        F.avg((y - p) * (y - p)).alias("mse"),
    )
    return out.select(
        group, F.col("n").cast("bigint"),
        F.when(F.col("_sst") > 0, F.round(1 - F.col("_sse") / F.col("_sst"), 4)).alias("r2"),
        "mae", "mse",
    )


def classification_report(pred: DataFrame, label: str = "estimated", prediction: str = "prediction") -> DataFrame:
    """Per class precision, recall, F1, support; macro and weighted averages; accuracy."""
    y, p = F.col(label).cast("string"), F.col(prediction).cast("string")
    pairs = pred.select(y.alias("y"), p.alias("p"))
    classes = pairs.select(F.col("y").alias("c")).union(pairs.select(F.col("p").alias("c"))).distinct()
    counts = pairs.groupBy("y", "p").count()
    tp = counts.filter(F.col("y") == F.col("p")).select(F.col("y").alias("c"), F.col("count").alias("tp"))
    sup = counts.groupBy(F.col("y").alias("c")).agg(F.sum("count").alias("support"))
    predicted = counts.groupBy(F.col("p").alias("c")).agg(F.sum("count").alias("npred"))
    per = classes.join(tp, "c", "left").join(sup, "c", "left").join(predicted, "c", "left").fillna(0, ["tp", "support", "npred"])
    prec = F.when(F.col("npred") > 0, F.col("tp") / F.col("npred")).otherwise(0.0)
    rec = F.when(F.col("support") > 0, F.col("tp") / F.col("support")).otherwise(0.0)
    per = per.select(F.col("c").alias("label"), prec.alias("precision"), rec.alias("recall"),
                     F.col("support").cast("bigint").alias("support"))
    per = per.withColumn("f1", F.when(F.col("precision") + F.col("recall") > 0,
                                      2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(0.0))
    n = F.sum("support")
    macro = per.agg(F.lit("macro avg").alias("label"), F.avg("precision").alias("precision"),
                    F.avg("recall").alias("recall"), F.avg("f1").alias("f1"), n.cast("bigint").alias("support"))
    weighted = per.agg(F.lit("weighted avg").alias("label"),
                       (F.sum(F.col("precision") * F.col("support")) / n).alias("precision"),
                       (F.sum(F.col("recall") * F.col("support")) / n).alias("recall"),
                       (F.sum(F.col("f1") * F.col("support")) / n).alias("f1"), n.cast("bigint").alias("support"))
    acc = pairs.agg(F.lit("accuracy").alias("label"), F.avg((F.col("y") == F.col("p")).cast("double")).alias("precision"),
                    F.count(F.lit(1)).cast("bigint").alias("support"))
    acc = acc.select("label", "precision", F.col("precision").alias("recall"), F.col("precision").alias("f1"), "support")
    cols = ["label", "precision", "recall", "f1", "support"]
    return per.select(*cols).unionByName(macro.select(*cols)).unionByName(weighted.select(*cols)).unionByName(acc.select(*cols))


def confusion_auc(pred: DataFrame, label: str = "estimated", prediction: str = "prediction", probability: str = "probability") -> DataFrame:
    """Binary confusion counts by name, ROC AUC (ties count half), log-loss, accuracy.

    AUC comes from average ranks of the scores: counts per distinct score
    and a running sum over distinct scores, never a sort of all rows in one
    task.
    """
    y, p, q = F.col(label).cast("int"), F.col(prediction).cast("int"), F.col(probability).cast("double")
    counts = pred.agg(
        F.sum(((p == 1) & (y == 1)).cast("long")).alias("tp"),
        F.sum(((p == 1) & (y == 0)).cast("long")).alias("fp"),
        F.sum(((p == 0) & (y == 0)).cast("long")).alias("tn"),
        F.sum(((p == 0) & (y == 1)).cast("long")).alias("fn"),
        F.avg(-(y * F.log(F.least(F.greatest(q, F.lit(1e-7)), F.lit(1 - 1e-7)))
                + (1 - y) * F.log(1 - F.least(F.greatest(q, F.lit(1e-7)), F.lit(1 - 1e-7))))).alias("log_loss"),
        F.count(F.lit(1)).alias("n"),
    )
    ranked = average_rank(pred.select(q.alias("_q"), y.alias("_y"), F.lit(0).alias("_g")), ["_g"], "_q", "_r")
    auc = ranked.agg(
        F.sum(F.when(F.col("_y") == 1, F.col("_r"))).alias("rs"),
        F.sum((F.col("_y") == 1).cast("long")).alias("n1"),
        F.sum((F.col("_y") == 0).cast("long")).alias("n0"),
    ).select(
        F.when((F.col("n1") > 0) & (F.col("n0") > 0),
               (F.col("rs") - F.col("n1") * (F.col("n1") + 1) / 2.0) / (F.col("n1") * F.col("n0"))).alias("auc")
    )
    return counts.select(
        "tp", "fp", "tn", "fn", auc.select("auc").scalar().alias("auc"), "log_loss",
        ((F.col("tp") + F.col("tn")) / F.col("n")).alias("accuracy"),
    )
