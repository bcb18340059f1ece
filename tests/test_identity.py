import datetime as dt

from vitalmart.operators.canonical import resolve_identities
from vitalmart.operators.ordering import ordered_index

T = dt.datetime(2025, 1, 1)


def _prior(spark):
    return spark.createDataFrame(
        [(5, "whoop", "10", "old@x", "A", None, T - dt.timedelta(days=9), T - dt.timedelta(days=1))],
        "internal_user_id bigint, source_system string, source_user_id string, email string, first_name string, "
        "last_name string, first_seen timestamp, last_seen timestamp")


def _sightings(spark):
    # made-up users for the test
    rows = [("whoop", "10", 20250103, 1, T, None, "Ann", None),
            ("whoop", "11", 20250102, 2, T, "b@x", "B", "Bee"),
            ("quest", "p1", 20250101, 3, T, None, None, None),
            ("whoop", "12", 20250101, 4, T + dt.timedelta(hours=1), None, None, None),
            ("whoop", "11", 20250104, 5, T + dt.timedelta(days=2), None, "Bo", None)]
    return spark.createDataFrame(rows, "source_system string, source_user_id string, batch_id bigint, seq bigint, "
                                       "seen_at timestamp, email string, first_name string, last_name string")


def test_new_ids_follow_prior_maximum_and_names_merge(spark):
    out = {(r.source_system, r.source_user_id): r for r in resolve_identities(_prior(spark), _sightings(spark)).collect()}
    assert out[("whoop", "10")].internal_user_id == 5
    assert out[("whoop", "10")].email == "old@x" and out[("whoop", "10")].first_name == "Ann"
    assert out[("whoop", "10")].first_seen == T - dt.timedelta(days=9) and out[("whoop", "10")].last_seen == T
    # new users by earliest batch, then system, then id
    assert [out[k].internal_user_id for k in [("quest", "p1"), ("whoop", "12"), ("whoop", "11")]] == [6, 7, 8]
    assert (out[("whoop", "11")].email, out[("whoop", "11")].first_name, out[("whoop", "11")].last_name) == \
        ("b@x", "Bo", "Bee")


def test_rerun_gives_same_ids(spark):
    first = sorted(tuple(r) for r in resolve_identities(_prior(spark), _sightings(spark)).collect())
    again = sorted(tuple(r) for r in resolve_identities(_prior(spark), _sightings(spark)).collect())
    assert first == again


def test_ordered_index_is_dense_and_ordered(spark):
    df = spark.range(0, 5000).selectExpr("(id * 7919) % 5000 as k").repartition(7)
    rows = ordered_index(df, ["k"], "pos", offset=10).collect()
    assert sorted((r.pos, r.k) for r in rows) == [(i + 11, i) for i in range(5000)]
