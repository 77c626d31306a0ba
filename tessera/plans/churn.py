"""Churn jobs: typing, profiling, cleaning, encoding and a logistic-regression model over
the customer export (churn_customers)."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.keys import row_hash, unit_interval
from tessera.functions.parsing import read_double
from tessera.operators import classify, clean, features, profile
from tessera.session import ensure_checkpoint_dir
from tessera.sources.csv import read_csv_text
from tessera.sources.tables import CHURN_COLUMNS, read_table

NUMERIC = ["tenure", "MonthlyCharges", "TotalCharges"]
TYPED_DOUBLES = ["SeniorCitizen", "tenure", "MonthlyCharges", "TotalCharges"]
SERVICE_COLUMNS = ["MultipleLines", "InternetService", "OnlineSecurity", "OnlineBackup",
                   "DeviceProtection", "TechSupport", "StreamingTV", "StreamingMovies",
                   "Contract", "PaperlessBilling", "PaymentMethod"]
PERSONAL_COLUMNS = ["gender", "Partner", "Dependents", "PhoneService"]
CATEGORICAL = PERSONAL_COLUMNS + SERVICE_COLUMNS
MODE_COLUMNS = CATEGORICAL + ["Label"]
DOMAIN_COLUMNS = ["gender", "SeniorCitizen"] + CATEGORICAL[1:] + ["Label"]
CROSSTAB_COLUMNS = ["gender", "SeniorCitizen"] + CATEGORICAL[1:]
FEATURES = NUMERIC + ["SeniorCitizen"] + CATEGORICAL
DEFAULT_SEED = 42


def type_customers(raw: DataFrame) -> DataFrame:
    """Cast the four numeric columns to doubles in one projection (bad text to null)."""
    return raw.withColumns({c: read_double(c) for c in TYPED_DOUBLES}).select(*CHURN_COLUMNS)


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "churn_customers")


def _typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return type_customers(_raw(spark, data_dir))


def load_churn_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """Read the export (header row, all text) and type it."""
    return type_customers(read_csv_text(spark, csv_path, CHURN_COLUMNS))


def churn_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(column, n_missing): nulls, and NaN in numeric columns, per column."""
    return profile.missing_counts(_typed(spark, data_dir))


def churn_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """(column, value): the raw domain of each categorical column, null included."""
    return profile.distinct_values(_raw(spark, data_dir), DOMAIN_COLUMNS)


def churn_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of customers still there after each month of tenure, per contract type; copies count once."""
    white = F.lit(" \t\n\x0b\x0c\r")
    rows = _typed(spark, data_dir).dropDuplicates(["customerID"]).where("tenure >= 0 and not isnan(tenure) and Label in ('Yes', 'No')")
    rows = rows.select(F.lower(F.trim("Contract", white)).alias("contract"), "tenure", (F.col("Label") == "Yes").alias("left"))
    return profile.survival_curve(rows.where("contract is not null"), "contract", "tenure", "left")


def churn_label_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """(column, value, label, n, pct): label shares within each category value."""
    return profile.label_crosstab(_raw(spark, data_dir), CROSSTAB_COLUMNS, "Label")


def churn_label_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-bin density histograms of the numeric columns per label."""
    return profile.label_histogram(_typed(spark, data_dir), NUMERIC, "Label")


def churn_label_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel densities of the numeric columns per label on a 1000-point grid."""
    return profile.label_density(_typed(spark, data_dir), NUMERIC, "Label")


def encoded_features(df: DataFrame) -> DataFrame:
    """Numeric columns as doubles and categorical columns (and Label) as frequency
    indexes, null kept null."""
    indexed = features.index_categories(df, CATEGORICAL + ["Label"], keep_null=False)
    return indexed.select(*[F.col(c) for c in NUMERIC + ["SeniorCitizen"]],
                          *[F.col(c + "_index").alias(c) for c in CATEGORICAL + ["Label"]])


def churn_label_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """(column, r): Pearson r of each of the 19 encoded features with the label index."""
    return profile.correlations_with(encoded_features(_typed(spark, data_dir)), FEATURES, "Label")


def churn_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """(a, b, r): Pearson matrix of the 19 encoded features."""
    return profile.correlation_matrix(encoded_features(_typed(spark, data_dir)), FEATURES)


def churn_impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenure and charges with null and NaN replaced by each column's mean."""
    return clean.impute_mean(_typed(spark, data_dir), NUMERIC).select("customerID", *NUMERIC)


def churn_senior_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """SeniorCitizen as a strict 0/1 flag (1 only for a positive number)."""
    return _typed(spark, data_dir).select(
        "customerID", clean.positive_flag("SeniorCitizen").cast("int").alias("SeniorCitizen"))


def churn_column_modes(spark: SparkSession, data_dir: str, cumulative: bool = False) -> DataFrame:
    """(column, mode, n): most frequent value of each categorical column and the label."""
    return clean.column_modes(_raw(spark, data_dir), MODE_COLUMNS, cumulative)


def churn_impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorical columns and the label with nulls replaced by each column's mode."""
    return clean.impute_mode(_raw(spark, data_dir), MODE_COLUMNS).select("customerID", *MODE_COLUMNS)


def churn_fill_undefined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorical columns and the label with null and '' replaced by 'Not Defined'."""
    return clean.fill_undefined(_raw(spark, data_dir), MODE_COLUMNS).select("customerID", *MODE_COLUMNS)


def churn_drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw export without exact repeated rows."""
    return clean.drop_duplicate_rows(_raw(spark, data_dir))


def churn_category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency indexes of the categorical columns and the label (null gets the extra index)."""
    indexed = features.index_categories(_raw(spark, data_dir), MODE_COLUMNS)
    return indexed.select("customerID", *[c + "_index" for c in MODE_COLUMNS])


def churn_min_max_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-imputed tenure and charges scaled to [0, 1], rounded to three decimals."""
    imputed = clean.impute_mean(_typed(spark, data_dir), NUMERIC)
    return features.scale_min_max(imputed, NUMERIC, 3).select(
        "customerID", *[c + "_scaled" for c in NUMERIC])


def churn_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot arrays of the eleven service and account columns."""
    encoded = features.one_hot(_raw(spark, data_dir), SERVICE_COLUMNS)
    return encoded.select("customerID", *[c + "_vec" for c in SERVICE_COLUMNS])


def churn_train_test_split(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """(customerID, split): a seeded, partitioning-independent 70/30 split."""
    return classify.split_column(_raw(spark, data_dir), seed).select("customerID", "split")


# ---- the model ---------------------------------------------------------------------


def fit_churn_preparation(train: DataFrame) -> PipelineModel:
    """Fit the churn preparation pipeline on ``train``."""
    return features.fit_preparation(train, NUMERIC, "SeniorCitizen", PERSONAL_COLUMNS,
                                    SERVICE_COLUMNS)


def labelled_split(typed: DataFrame, seed: int = DEFAULT_SEED) -> tuple[DataFrame, DataFrame]:
    """Drop unlabelled rows, add target = 1.0 for 'Yes', and split 70/30 by seed."""
    labelled = typed.where(F.col("Label").isNotNull())
    split = classify.split_column(labelled, seed).withColumn(
        "target", F.when(F.col("Label") == "Yes", 1.0).otherwise(0.0))
    return split.where(F.col("split") == "train"), split.where(F.col("split") == "test")


def train_churn_model(typed: DataFrame, seed: int = DEFAULT_SEED, max_iter: int = 10):
    """Fit preparation and classifier on the training rows only.

    Returns (preparation, classifier, prepared training rows, prepared test rows).
    """
    train, test = labelled_split(typed, seed)
    ensure_checkpoint_dir(train.sparkSession)
    train = train.checkpoint()
    prep = fit_churn_preparation(train)
    train_ready = prep.transform(train)
    model = classify.fit_logistic(train_ready, label="target", max_iter=max_iter)
    return prep, model, train_ready, prep.transform(test)


def _with_yes_no(scored: DataFrame) -> DataFrame:
    return scored.withColumn("predicted", F.when(F.col("prediction") == 1.0, "Yes").otherwise("No"))


def classifier_report(typed: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """(split, metric, value): accuracy and weighted F1 on training and held-out rows."""
    _, model, train_ready, test_ready = train_churn_model(typed, seed)
    parts = []
    for name, rows in (("train", train_ready), ("test", test_ready)):
        m = classify.weighted_metrics(_with_yes_no(model.transform(rows)), "Label", "predicted")
        parts.append(m.select(F.explode(F.array(
            F.struct(F.lit(name).alias("split"), F.lit("accuracy").alias("metric"),
                     F.col("accuracy").alias("value")),
            F.struct(F.lit(name).alias("split"), F.lit("weighted_f1").alias("metric"),
                     F.col("f1").alias("value")))).alias("r")).select("r.*"))
    return parts[0].unionByName(parts[1])


def churn_classifier_training(spark: SparkSession, csv_path: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """End to end from the CSV export: type, drop unlabelled rows, split, fit, report."""
    return classifier_report(load_churn_csv(spark, csv_path), seed)


def tune_churn_classifier(spark: SparkSession, data_dir: str, penalties: tuple[float, ...] = (0.0, 0.01, 0.1),
                          folds: int = 3, seed: int = DEFAULT_SEED) -> DataFrame:
    """(penalty, valid_f1, chosen, test_f1): cross-validated choice of the churn model's penalty.

    Every fold's preparation and models see only the other folds, identical rows share a fold, and the
    test rows serve only to score the chosen model, refitted on all training rows.
    """
    typed = _typed(spark, data_dir)
    train, test = labelled_split(typed, seed)
    ensure_checkpoint_dir(spark)
    fold = F.floor(unit_interval(row_hash(seed + 1, typed.columns)) * folds)
    train = train.withColumn("fold", fold).checkpoint()

    def scores(fitted: DataFrame, held_out: DataFrame, strengths: list[float]) -> list[float]:
        prep = fit_churn_preparation(fitted)
        ready, rows = prep.transform(fitted), prep.transform(held_out)
        models = [classify.fit_logistic(ready, label="target", penalty=p) for p in strengths]
        return [classify.weighted_metrics(_with_yes_no(m.transform(rows)), "Label", "predicted").first().f1 or 0.0
                for m in models]

    by_fold = [scores(train.where(F.col("fold") != k), train.where(F.col("fold") == k), list(penalties))
               for k in range(folds)]
    valid = {p: sum(f1) / folds for p, f1 in zip(penalties, zip(*by_fold))}
    best = max(valid, key=lambda p: (valid[p], -p))
    test_f1, = scores(train, test, [best])
    return spark.createDataFrame([(p, f1, p == best, test_f1 if p == best else None) for p, f1 in valid.items()],
                                 "penalty double, valid_f1 double, chosen boolean, test_f1 double")


def churn_objective_history(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """(iteration, objective): training loss of the churn classifier per iteration."""
    _, model, _, _ = train_churn_model(_typed(spark, data_dir), seed)
    return classify.objective_history(spark, model)


def churn_score_customers(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Held-out customers with the model's churn probability and predicted label."""
    _, model, _, test_ready = train_churn_model(_typed(spark, data_dir), seed)
    scored = classify.positive_probability(model.transform(test_ready))
    return scored.select("customerID", F.col("Label").alias("label"),
                         F.col("p_yes").alias("probability"),
                         F.when(F.col("p_yes") > 0.5, "Yes").otherwise("No").alias("prediction"))


def churn_feature_preparation(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Fit the preparation on the training split and apply it to every row: customerID,
    split and the assembled feature vector as an array."""
    typed = _typed(spark, data_dir)
    train, _ = labelled_split(typed, seed)
    prep = fit_churn_preparation(train)
    prepared = prep.transform(classify.split_column(typed, seed))
    return prepared.select("customerID", "split", vector_to_array("features").alias("features"))


# ---- metrics of a fixed stand-in rule ----------------------------------------------


def stand_in_predictions(typed: DataFrame) -> DataFrame:
    """Rows with a label and a usable tenure, predicted 'Yes' when tenure < 24."""
    kept = typed.where(F.col("Label").isNotNull() & F.col("tenure").isNotNull()
                       & ~F.isnan("tenure"))
    return kept.select(F.col("Label").alias("label"),
                       F.when(F.col("tenure") < 24, "Yes").otherwise("No").alias("prediction"))


def churn_weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """(f1): class-size-weighted F1 of the stand-in rule 'Yes when tenure < 24'."""
    return classify.weighted_metrics(stand_in_predictions(_typed(spark, data_dir))).select("f1")


def churn_metrics_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class fpr, tpr, precision, recall and F1 of the stand-in rule."""
    return classify.metrics_by_label(stand_in_predictions(_typed(spark, data_dir))).select(
        "label", "fpr", "tpr", "precision", "recall", "f1")


def churn_weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and class-size-weighted rates of the stand-in rule."""
    return classify.weighted_metrics(stand_in_predictions(_typed(spark, data_dir)))


def churn_accuracy_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """(tp, fp, accuracy, precision) of the stand-in rule for the class 'Yes'."""
    return classify.accuracy_precision(stand_in_predictions(_typed(spark, data_dir)), "Yes")


# ---- expected results as DuckDB SQL --------------------------------------------------

def _dbl(col: str) -> str:
    t = f"trim(\"{col}\", ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"
    return (f"(CASE WHEN {t} = 'NaN' THEN CAST('NaN' AS DOUBLE) "
            f"WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({t} AS DOUBLE) END)")


def _q(cols: list[str]) -> str:
    return ", ".join(f'"{c}"' for c in cols)


TYPED_CUSTOMERS_SQL = "SELECT " + ", ".join(
    f'{_dbl(c)} AS "{c}"' if c in TYPED_DOUBLES else f'"{c}"' for c in CHURN_COLUMNS
) + " FROM churn_customers"

LOAD_CHURN_CSV_SQL = TYPED_CUSTOMERS_SQL

CHURN_MISSING_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", COUNT(*) FILTER (WHERE \"{c}\" IS NULL"
    + (f" OR isnan(\"{c}\")" if c in TYPED_DOUBLES else "") + ") AS n_missing "
    f"FROM ({TYPED_CUSTOMERS_SQL})" for c in CHURN_COLUMNS)

CHURN_DISTINCT_VALUES_SQL = " UNION ".join(
    f"SELECT DISTINCT '{c}' AS \"column\", \"{c}\" AS value FROM churn_customers"
    for c in DOMAIN_COLUMNS)

CHURN_LABEL_CROSSTAB_SQL = f"""
WITH long AS ({" UNION ALL ".join(
    f"SELECT '{c}' AS col, \"{c}\" AS value, Label FROM churn_customers "
    f"WHERE \"{c}\" IS NOT NULL AND Label IS NOT NULL" for c in CROSSTAB_COLUMNS)}),
labels AS (SELECT DISTINCT Label FROM churn_customers WHERE Label IS NOT NULL),
cells AS (SELECT DISTINCT col, value FROM long),
counts AS (SELECT col, value, Label, COUNT(*) AS n FROM long GROUP BY ALL),
totals AS (SELECT col, value, COUNT(*) AS t FROM long GROUP BY ALL)
SELECT c.col AS "column", c.value, l.Label AS label, COALESCE(n, 0) AS n,
       COALESCE(n, 0) * 100.0 / t.t AS pct
FROM cells c CROSS JOIN labels l
LEFT JOIN counts k ON k.col = c.col AND k.value = c.value AND k.Label = l.Label
JOIN totals t ON t.col = c.col AND t.value = c.value"""

CHURN_IMPUTE_MEAN_SQL = f"""
WITH t AS ({TYPED_CUSTOMERS_SQL})
SELECT customerID, {", ".join(
    f'CASE WHEN "{c}" IS NULL OR isnan("{c}") THEN (SELECT AVG("{c}") FROM t WHERE NOT isnan("{c}")) '
    f'ELSE "{c}" END AS "{c}"' for c in NUMERIC)}
FROM t"""

CHURN_SENIOR_FLAG_SQL = f"""
SELECT customerID, CAST(CASE WHEN SeniorCitizen > 0 AND NOT isnan(SeniorCitizen) THEN 1 ELSE 0 END
                        AS INTEGER) AS SeniorCitizen
FROM ({TYPED_CUSTOMERS_SQL})"""

_MODES = " UNION ALL ".join(
    f"SELECT * FROM (SELECT '{c}' AS \"column\", \"{c}\" AS mode, COUNT(*) AS n, {i} AS ord "
    f"FROM churn_customers WHERE \"{c}\" IS NOT NULL GROUP BY 2 ORDER BY n DESC, mode LIMIT 1)"
    for i, c in enumerate(MODE_COLUMNS))

CHURN_COLUMN_MODES_SQL = f"""SELECT "column", mode, n FROM ({_MODES}) ORDER BY ord"""

CHURN_IMPUTE_MODE_SQL = f"""
WITH m AS ({_MODES})
SELECT customerID, {", ".join(
    f'COALESCE("{c}", (SELECT mode FROM m WHERE "column" = \'{c}\')) AS "{c}"' for c in MODE_COLUMNS)}
FROM churn_customers"""

CHURN_FILL_UNDEFINED_SQL = f"""
SELECT customerID, {", ".join(
    f'COALESCE(NULLIF("{c}", \'\'), \'Not Defined\') AS "{c}"' for c in MODE_COLUMNS)}
FROM churn_customers"""

CHURN_DROP_DUPLICATES_SQL = "SELECT DISTINCT * FROM churn_customers"

CHURN_CATEGORY_INDEX_SQL = "WITH " + ", ".join(
    f"""i_{i} AS (SELECT v, CAST(ROW_NUMBER() OVER (ORDER BY n DESC, v) - 1 AS DOUBLE) AS idx,
                 COUNT(*) OVER () AS k
                 FROM (SELECT "{c}" AS v, COUNT(*) AS n FROM churn_customers
                       WHERE "{c}" IS NOT NULL GROUP BY 1))"""
    for i, c in enumerate(MODE_COLUMNS)) + " SELECT customerID, " + ", ".join(
    f"""COALESCE((SELECT idx FROM i_{i} WHERE v = t."{c}"),
                 (SELECT CAST(COUNT(*) AS DOUBLE) FROM i_{i})) AS "{c}_index\""""
    for i, c in enumerate(MODE_COLUMNS)) + " FROM churn_customers t"

CHURN_MIN_MAX_SCALE_SQL = f"""
WITH m AS ({CHURN_IMPUTE_MEAN_SQL})
SELECT customerID, {", ".join(
    f'''CASE WHEN (SELECT MAX("{c}") FROM m) = (SELECT MIN("{c}") FROM m) THEN 0.5
             ELSE round_even(("{c}" - (SELECT MIN("{c}") FROM m))
                             / ((SELECT MAX("{c}") FROM m) - (SELECT MIN("{c}") FROM m)), 3)
        END AS "{c}_scaled"''' for c in NUMERIC)}
FROM m"""

_STAND_IN = f"""
SELECT Label AS label, CASE WHEN tenure < 24 THEN 'Yes' ELSE 'No' END AS prediction
FROM ({TYPED_CUSTOMERS_SQL}) WHERE Label IS NOT NULL AND tenure IS NOT NULL AND NOT isnan(tenure)"""

_METRICS_BY_LABEL_FULL = f"""
WITH p AS ({_STAND_IN}),
c AS (SELECT DISTINCT label AS c FROM p),
k AS (SELECT c.c,
             COUNT(*) FILTER (WHERE p.label = c.c AND p.prediction = c.c) AS tp,
             COUNT(*) FILTER (WHERE p.label <> c.c AND p.prediction = c.c) AS fp,
             COUNT(*) FILTER (WHERE p.label = c.c AND p.prediction <> c.c) AS fn,
             COUNT(*) FILTER (WHERE p.label <> c.c AND p.prediction <> c.c) AS tn,
             COUNT(*) FILTER (WHERE p.label = c.c) AS n_c, COUNT(*) AS total
      FROM c CROSS JOIN p GROUP BY c.c),
r AS (SELECT c, n_c, total, tp,
             COALESCE(fp / NULLIF(fp + tn, 0), 0) AS fpr,
             COALESCE(tp / NULLIF(tp + fn, 0), 0) AS tpr,
             COALESCE(tp / NULLIF(tp + fp, 0), 0) AS precision
      FROM k)
SELECT c AS label, fpr, tpr, precision, tpr AS recall,
       COALESCE(2 * precision * tpr / NULLIF(precision + tpr, 0), 0) AS f1,
       n_c, total, tp
FROM r"""

CHURN_WEIGHTED_METRICS_SQL = f"""
SELECT SUM(tp) / MAX(total) AS accuracy,
       SUM(n_c * fpr) / MAX(total) AS fpr, SUM(n_c * tpr) / MAX(total) AS tpr,
       SUM(n_c * precision) / MAX(total) AS precision, SUM(n_c * recall) / MAX(total) AS recall,
       SUM(n_c * f1) / MAX(total) AS f1
FROM ({_METRICS_BY_LABEL_FULL})"""

CHURN_METRICS_BY_LABEL_SQL = f"""
SELECT label, fpr, tpr, precision, recall, f1 FROM ({_METRICS_BY_LABEL_FULL})"""

CHURN_WEIGHTED_F1_SQL = f"SELECT f1 FROM ({CHURN_WEIGHTED_METRICS_SQL})"

CHURN_ACCURACY_PRECISION_SQL = f"""
SELECT COUNT(*) FILTER (WHERE prediction = 'Yes' AND label = 'Yes') AS tp,
       COUNT(*) FILTER (WHERE prediction = 'Yes' AND label <> 'Yes') AS fp,
       COUNT(*) FILTER (WHERE prediction = label) / COUNT(*) AS accuracy,
       COUNT(*) FILTER (WHERE prediction = 'Yes' AND label = 'Yes')
         / NULLIF(COUNT(*) FILTER (WHERE prediction = 'Yes'), 0) AS precision
FROM ({_STAND_IN})"""

_ENCODED = f"""
WITH t AS ({TYPED_CUSTOMERS_SQL}), """ + ", ".join(
    f"""x_{i} AS (SELECT v, CAST(ROW_NUMBER() OVER (ORDER BY n DESC, v) - 1 AS DOUBLE) AS idx
                 FROM (SELECT "{c}" AS v, COUNT(*) AS n FROM t WHERE "{c}" IS NOT NULL GROUP BY 1))"""
    for i, c in enumerate(CATEGORICAL + ["Label"])) + \
    ", e AS (SELECT " + ", ".join(f'"{c}"' for c in NUMERIC + ["SeniorCitizen"]) + ", " + ", ".join(
        f'(SELECT idx FROM x_{i} WHERE v = t."{c}") AS "{c}"'
        for i, c in enumerate(CATEGORICAL + ["Label"])) + " FROM t)"


def _corr(a: str, b: str) -> str:
    ok = f'("{a}" IS NOT NULL AND NOT isnan("{a}") AND "{b}" IS NOT NULL AND NOT isnan("{b}"))'
    return (f'covar_samp(CASE WHEN {ok} THEN "{a}" END, CASE WHEN {ok} THEN "{b}" END) / '
            f'NULLIF(stddev_samp(CASE WHEN {ok} THEN "{a}" END) * '
            f'stddev_samp(CASE WHEN {ok} THEN "{b}" END), 0)')


CHURN_LABEL_CORRELATIONS_SQL = _ENCODED + " " + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", {_corr(c, 'Label')} AS r FROM e" for c in FEATURES)

CHURN_CORRELATION_MATRIX_SQL = _ENCODED + " " + " UNION ALL ".join(
    f"SELECT '{a}' AS a, '{b}' AS b, "
    + (f"CASE WHEN stddev_samp(CASE WHEN NOT isnan(\"{a}\") THEN \"{a}\" END) > 0 THEN 1.0 END"
       if a == b else _corr(a, b)) + " AS r FROM e"
    for a in FEATURES for b in FEATURES)

_VALUES = f"""
WITH t AS ({TYPED_CUSTOMERS_SQL})
""" + " UNION ALL ".join(
    f"SELECT '{c}' AS col, Label AS label, \"{c}\" AS x FROM t "
    f"WHERE Label IS NOT NULL AND \"{c}\" IS NOT NULL AND NOT isnan(\"{c}\")" for c in NUMERIC)

CHURN_LABEL_HISTOGRAM_SQL = f"""
WITH v AS ({_VALUES}),
s AS (SELECT col, label, COUNT(*) AS m,
             CASE WHEN MAX(x) > MIN(x) THEN MIN(x) ELSE MIN(x) - 0.5 END AS lo0,
             CASE WHEN MAX(x) > MIN(x) THEN (MAX(x) - MIN(x)) / 10 ELSE 1.0 / 10 END AS w
      FROM v GROUP BY col, label),
r AS (SELECT v.col, v.label, v.x, s.lo0, s.w,
             least(greatest(CAST(floor((v.x - s.lo0) / s.w) AS INTEGER), 0), 9) AS i0
      FROM v JOIN s USING (col, label)),
c AS (SELECT col, label,
             greatest(CASE WHEN x < lo0 + i0 * w THEN i0 - 1
                           WHEN i0 < 9 AND x >= lo0 + (i0 + 1) * w THEN i0 + 1
                           ELSE i0 END, 0) + 1 AS bin
      FROM r),
k AS (SELECT col, label, bin, COUNT(*) AS n FROM c GROUP BY ALL)
SELECT s.col AS "column", s.label, CAST(b.bin AS INTEGER) AS bin,
       s.lo0 + (b.bin - 1) * s.w AS lo, s.lo0 + b.bin * s.w AS hi,
       COALESCE(k.n, 0) AS n, COALESCE(k.n, 0) / (s.m * s.w) AS density
FROM s CROSS JOIN (SELECT range + 1 AS bin FROM range(10)) b
LEFT JOIN k ON k.col = s.col AND k.label = s.label AND k.bin = b.bin"""

CHURN_LABEL_DENSITY_SQL = f"""
WITH v AS ({_VALUES}),
s AS (SELECT col, label, COUNT(*) AS m, stddev_samp(x) * pow(COUNT(*), -0.2) AS h,
             MIN(x) - (MAX(x) - MIN(x)) / 2 AS g0, (MAX(x) - MIN(x)) * 2 / 999 AS step
      FROM v GROUP BY col, label HAVING COUNT(*) >= 2 AND stddev_samp(x) > 0),
w AS (SELECT col, label, x, COUNT(*) AS k FROM v GROUP BY ALL),
g AS (SELECT s.*, CAST(i.range AS INTEGER) AS i, s.g0 + i.range * s.step AS gx
      FROM s CROSS JOIN range(1000) i)
SELECT g.col AS "column", g.label, g.i, g.gx AS x,
       SUM(w.k * exp(-((g.gx - w.x) * (g.gx - w.x)) / (2 * g.h * g.h)))
         / (g.m * g.h * sqrt(2 * pi())) AS density
FROM g JOIN w ON w.col = g.col AND w.label = g.label
GROUP BY g.col, g.label, g.i, g.gx, g.m, g.h"""

CHURN_ONE_HOT_SQL = "WITH " + ", ".join(
    f"""o_{i} AS (SELECT v, ROW_NUMBER() OVER (ORDER BY n DESC, v) - 1 AS idx
                 FROM (SELECT "{c}" AS v, COUNT(*) AS n FROM churn_customers
                       WHERE "{c}" IS NOT NULL GROUP BY 1))"""
    for i, c in enumerate(SERVICE_COLUMNS)) + ", x AS (SELECT customerID, " + ", ".join(
    f"""COALESCE((SELECT idx FROM o_{i} WHERE v = t."{c}"), (SELECT COUNT(*) FROM o_{i})) AS i_{i},
        (SELECT COUNT(*) FROM o_{i}) + 1 AS k_{i}"""
    for i, c in enumerate(SERVICE_COLUMNS)) + " FROM churn_customers t) SELECT customerID, " + ", ".join(
    f"""list_transform(range(k_{i}), lambda j: CAST(CASE WHEN j = i_{i} THEN 1 ELSE 0 END AS DOUBLE))
        AS "{c}_vec\""""
    for i, c in enumerate(SERVICE_COLUMNS)) + " FROM x"

CHURN_SURVIVAL_CURVE_SQL = f"""
WITH c AS (SELECT DISTINCT ON (customerID) lower(trim(Contract, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS contract,
                  tenure, Label FROM ({TYPED_CUSTOMERS_SQL})),
t AS (SELECT contract, tenure, count(*) AS n, count(*) FILTER (WHERE Label = 'Yes') AS churned FROM c
      WHERE contract IS NOT NULL AND tenure >= 0 AND NOT isnan(tenure) AND Label IN ('Yes', 'No') GROUP BY ALL),
r AS (SELECT *, CAST(SUM(n) OVER (PARTITION BY contract ORDER BY tenure DESC) AS BIGINT) AS at_risk FROM t)
SELECT a.contract, a.tenure, a.at_risk, a.churned, product(1 - b.churned / b.at_risk) AS survival
FROM r a JOIN r b ON a.contract = b.contract AND b.tenure <= a.tenure GROUP BY ALL"""
