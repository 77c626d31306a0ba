"""Seeded splits, logistic regression and classification metrics as DataFrames."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.keys import row_hash, unit_interval


def split_column(df: DataFrame, seed: int, train_fraction: float = 0.7,
                 name: str = "split") -> DataFrame:
    """Add 'train' or 'test' from a seeded hash of the row's values: identical rows share
    a side and the split never depends on partitioning."""
    u = unit_interval(row_hash(seed, df.columns))
    return df.withColumn(name, F.when(u < train_fraction, "train").otherwise("test"))


def fit_logistic(train: DataFrame, features: str = "features", label: str = "label",
                 max_iter: int = 10, penalty: float = 0.0) -> LogisticRegressionModel:
    """Binary logistic regression with a squared penalty of strength ``penalty``."""
    return LogisticRegression(featuresCol=features, labelCol=label, maxIter=max_iter, regParam=penalty,
                              family="binomial").fit(train)


def positive_probability(scored: DataFrame, col: str = "probability") -> DataFrame:
    return scored.withColumn("p_yes", vector_to_array(col)[1])


def objective_history(spark: SparkSession, model: LogisticRegressionModel) -> DataFrame:
    history = model.summary.objectiveHistory
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(history)],
                                 "iteration int, objective double")


def _ratio(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def metrics_by_label(scored: DataFrame, label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """(label, n, fpr, tpr, precision, recall, f1) per label class, one-vs-rest.

    All counts come from the (label, prediction) confusion table, whose size is the
    number of classes squared; zero denominators give 0.
    """
    conf = scored.groupBy(F.col(label).alias("l"), F.col(prediction).alias("p")) \
        .agg(F.count(F.lit(1)).alias("k"))
    total = conf.select(F.sum("k")).scalar()
    by_label = conf.groupBy("l").agg(F.sum("k").alias("n_c"),
                                     F.sum(F.when(F.col("l") == F.col("p"), F.col("k"))
                                           .otherwise(0)).alias("tp"))
    by_pred = conf.groupBy(F.col("p").alias("l")).agg(F.sum("k").alias("pred_c"))
    m = by_label.join(by_pred, "l", "left").fillna(0, ["pred_c"])
    tp, n_c, pred_c = F.col("tp"), F.col("n_c"), F.col("pred_c")
    fp, fn = pred_c - tp, n_c - tp
    tn = total - tp - fp - fn
    precision, recall = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    f1 = _ratio(2 * precision * recall, precision + recall)
    return m.select(F.col("l").alias("label"), n_c.alias("n"), total.alias("total"),
                    tp.alias("tp"), fp.alias("fp"),
                    _ratio(fp, fp + tn).alias("fpr"), recall.alias("tpr"),
                    precision.alias("precision"), recall.alias("recall"), f1.alias("f1"))


def weighted_metrics(scored: DataFrame, label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """Accuracy and class-size-weighted fpr, tpr, precision, recall and f1."""
    per = metrics_by_label(scored, label, prediction)
    w = F.col("n") / F.col("total")
    return per.agg(
        (F.sum("tp") / F.first("total")).alias("accuracy"),
        *[F.sum(w * F.col(m)).alias(m) for m in ("fpr", "tpr", "precision", "recall", "f1")])


def accuracy_precision(scored: DataFrame, positive: str, label: str = "label",
                       prediction: str = "prediction") -> DataFrame:
    """True and false positives for one class, overall accuracy and that class's precision."""
    pred_pos = F.col(prediction) == positive
    return scored.agg(
        F.count_if(pred_pos & (F.col(label) == positive)).alias("tp"),
        F.count_if(pred_pos & ~(F.col(label) == positive)).alias("fp"),
        (F.count_if(F.col(label) == F.col(prediction)) / F.count(F.lit(1))).alias("accuracy"),
    ).select("tp", "fp", "accuracy",
             F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fp")).cast("double"))
             .alias("precision"))
