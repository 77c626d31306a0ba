import math

import pytest
from pyspark.sql import functions as F

from tessera.operators import classify, clean, features, profile
from tessera.plans import churn
from tests.oracle import assert_same, duck

SQL_CASES = sorted(k[:-4].lower() for k in dir(churn)
                   if k.startswith("CHURN_") and k.endswith("_SQL"))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", SQL_CASES)
def test_churn_job_matches_sql(spark, request, which, name):
    d = request.getfixturevalue(which)
    assert_same(getattr(churn, name)(spark, d), duck(d), getattr(churn, name.upper() + "_SQL"), digits=9)


def test_typed_reading(spark):
    raw = spark.createDataFrame([(" 1.5 ",), ("NaN",), ("unknown",), (" ",), (None,), ("1e2",)], "x string")
    from tessera.functions.parsing import read_double
    got = [r[0] for r in raw.select(read_double("x")).collect()]
    assert got[0] == 1.5 and math.isnan(got[1]) and got[2:5] == [None, None, None] and got[5] == 100.0


def test_senior_flag_edges(spark):
    df = spark.createDataFrame([(None,), (float("nan"),), (-1.0,), (0.0,), (2.0,)], "s double")
    assert [r[0] for r in df.select(clean.positive_flag("s")).collect()] == [0, 0, 0, 0, 1]


def test_modes_cumulative(spark):
    df = spark.createDataFrame([(None, "x"), (None, "x"), ("p", "y")], "a string, b string")
    independent = {r["column"]: r["mode"] for r in clean.column_modes(df, ["a", "b"]).collect()}
    cumulative = {r["column"]: r["mode"] for r in clean.column_modes(df, ["a", "b"], True).collect()}
    assert independent["b"] == "x" and cumulative["b"] == "y"


def test_fill_undefined_edges(spark):
    df = spark.createDataFrame([(None,), ("",), (" ",)], "c string")
    assert [r.c for r in clean.fill_undefined(df, ["c"]).collect()] == ["Not Defined", "Not Defined", " "]


def test_constant_column_scaling_and_correlation(spark):
    df = spark.createDataFrame([(1.0, 3.0), (1.0, 4.0), (1.0, 5.0)], "a double, b double")
    assert {r.a_scaled for r in features.scale_min_max(df, ["a"]).collect()} == {0.5}
    r = dict((x["column"], x["r"]) for x in profile.correlations_with(df, ["a"], "b").collect())
    assert r["a"] is None


def test_histogram_bins_cover_all_values(spark, small_dir):
    h = churn.churn_label_histogram(spark, small_dir)
    typed = churn._typed(spark, small_dir)
    usable = typed.where("Label is not null")
    for c in churn.NUMERIC:
        want = usable.where(F.col(c).isNotNull() & ~F.isnan(c)).count()
        got = h.where(F.col("column") == c).agg(F.sum("n")).first()[0]
        assert got == want
    assert h.groupBy("column", "label").count().where("count != 10").count() == 0


def test_density_integrates_to_about_one(spark, small_dir):
    d = churn.churn_label_density(spark, small_dir)
    per = d.groupBy("column", "label").agg(
        F.count(F.lit(1)).alias("k"), F.sum("density").alias("s"),
        ((F.max("x") - F.min("x")) / 999).alias("step")).collect()
    for r in per:
        assert r.k == 1000
        assert abs(r.s * r.step - 1.0) < 0.02


def test_split_is_stable_and_near_70(spark, small_dir):
    a = churn.churn_train_test_split(spark, small_dir, seed=5)
    b = churn.churn_train_test_split(spark, small_dir, seed=5)
    assert sorted(a.collect()) == sorted(b.repartition(3).collect())
    sf1 = churn.churn_train_test_split(spark, small_dir.replace("sf0.01", "sf0.1"), seed=5)
    share = sf1.where("split = 'train'").select("customerID").distinct().count() / \
        sf1.select("customerID").distinct().count()
    assert abs(share - 0.7) <= 0.02


def test_classifier_quality(spark, data_root):
    d = f"{data_root}/sf0.1"
    report = {(r.split, r.metric): r.value for r in churn.classifier_report(churn._typed(spark, d)).collect()}
    assert report[("test", "accuracy")] >= 0.72 and report[("test", "weighted_f1")] >= 0.70
    history = [r.objective for r in churn.churn_objective_history(spark, d).orderBy("iteration").collect()]
    assert 1 <= len(history) <= 11 and history[0] <= math.log(2) + 1e-9 and history[-1] <= history[0]
    scored = churn.churn_score_customers(spark, d)
    means = dict(scored.groupBy("label").agg(F.avg("probability")).collect())
    assert means["Yes"] > means["No"]
    assert scored.where("label = prediction").count() >= 0.72 * scored.count()


def test_metrics_equal_spark_ml(spark, small_dir):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator
    pred = churn.stand_in_predictions(churn._typed(spark, small_dir))
    numeric = pred.select((F.col("label") == "Yes").cast("double").alias("l"),
                          (F.col("prediction") == "Yes").cast("double").alias("p"))
    ml = MulticlassClassificationEvaluator(labelCol="l", predictionCol="p", metricName="f1").evaluate(numeric)
    ours = classify.weighted_metrics(pred).first().f1
    assert abs(ml - ours) < 1e-9


def test_preparation_round_trip(spark, small_dir, tmp_path):
    from pyspark.ml import PipelineModel
    typed = churn._typed(spark, small_dir)
    train, test = churn.labelled_split(typed)
    prep = churn.fit_churn_preparation(train)
    prep.write().save(str(tmp_path / "prep"))
    again = PipelineModel.load(str(tmp_path / "prep"))
    a = prep.transform(test).select("customerID", "features").collect()
    b = again.transform(test).select("customerID", "features").collect()
    assert a == b


def test_one_hot_matches_index(spark, small_dir):
    vecs = churn.churn_one_hot(spark, small_dir)
    idx = churn.churn_category_index(spark, small_dir)
    joined = vecs.join(idx, "customerID").collect()
    for r in joined[:200]:
        for c in churn.SERVICE_COLUMNS:
            v = r[c + "_vec"]
            assert sum(v) == 1.0 and v.index(1.0) == int(r[c + "_index"])


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_cumulative_modes_match_sql(spark, request, which):
    d = request.getfixturevalue(which)
    cols = churn.MODE_COLUMNS
    parts = []
    for i, c in enumerate(cols):
        cond = " AND ".join([f'"{p}" IS NOT NULL' for p in cols[:i + 1]])
        parts.append(f"SELECT * FROM (SELECT '{c}' AS \"column\", \"{c}\" AS mode, COUNT(*) AS n "
                     f"FROM churn_customers WHERE {cond} GROUP BY 2 ORDER BY n DESC, mode LIMIT 1)")
    sql = " UNION ALL ".join(parts)
    assert_same(churn.churn_column_modes(spark, d, cumulative=True), duck(d), sql)


def test_tuned_penalty(spark, small_dir):
    rows = churn.tune_churn_classifier(spark, small_dir).collect()
    chosen, = [r for r in rows if r.chosen]
    assert chosen.valid_f1 == max(r.valid_f1 for r in rows) and 0.6 < chosen.test_f1 <= 1
    assert all(r.test_f1 is None for r in rows if not r.chosen)
