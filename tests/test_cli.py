from tessera.__main__ import jobs, main


def test_every_job_is_listed():
    listed = jobs()
    for name in ["seller_revenue_share", "word_count_regex", "churn_missing_counts",
                 "assign_trip_sequence", "score_trip_stream"]:
        assert name in listed


def test_runs_a_job_to_parquet(spark, small_dir, tmp_path):
    out = str(tmp_path / "share")
    assert main(["seller_revenue_share", small_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert main(["no_such_job", small_dir]) == 2
