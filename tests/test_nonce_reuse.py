"""Nonce reuse report against a direct computation on built uses (made up for the test)."""

from datetime import datetime, timedelta, timezone

from maskspark.plans.ingest_jobs import nonce_reuse

T0 = datetime(2026, 3, 2, 23, 59, 0, tzinfo=timezone.utc)


def test_reuse_counts_and_gaps(spark):
    uses = [(1, 0, "C1", "n1", 0), (2, 0, "C1", "n1", 100), (3, 0, "C1", "n1", 400), (4, 0, "C1", "n1", 90000),
            (5, 0, "C1", "n2", 0), (6, 1, "C2", "n1", 5), (7, 0, "C2", "n1", 5.5), (8, 0, "C2", "", 1)]
    rows = [(d, p, c, n, T0 + timedelta(seconds=s)) for d, p, c, n, s in uses]
    df = spark.createDataFrame(rows, "delivery_id long, pos int, client_id string, nonce string, received_at timestamp")
    got = {(r.client_id, r.nonce): r for r in nonce_reuse(df).collect()}
    assert set(got) == {("C1", "n1"), ("C2", "n1")}
    c1 = got[("C1", "n1")]
    # 0 accepted, 100 replay, 400 accepted (>= 300 after 0), 90000 accepted (crosses midnight).
    assert (c1.uses, c1.accepted, c1.replays) == (4, 3, 1)
    assert (c1.min_gap_seconds, c1.max_gap_seconds) == (100.0, 89600.0)
    c2 = got[("C2", "n1")]
    assert (c2.uses, c2.accepted, c2.replays, c2.min_gap_seconds) == (2, 1, 1, 0.5)
