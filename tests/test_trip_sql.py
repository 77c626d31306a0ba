import pytest

from tessera.plans import streams, trips
from tests.oracle import assert_same, duck

CASES = [(trips, n) for n in ["parse_trip_times", "trip_calendar_parts", "assign_trip_sequence",
                              "trip_documents", "assign_trip_clusters", "trip_cluster_sizes",
                              "trip_cluster_cost", "trip_cluster_silhouette", "cluster_map_points"]] + \
        [(streams, n) for n in ["decode_trip_messages", "read_message_stream", "score_trip_stream",
                                "backfill_trip_documents", "publish_trip_messages",
                                "republish_scored_trips", "index_trip_stream"]]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_trip_job_matches_sql(spark, request, which, module, name):
    d = request.getfixturevalue(which)
    assert_same(getattr(module, name)(spark, d), duck(d), getattr(module, name.upper() + "_SQL"))
