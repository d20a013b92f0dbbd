"""Poll schedule report on small built tables against a direct computation.

The deliveries and connections below are made up for the test.
"""

import json
from datetime import datetime, timedelta, timezone

from maskspark.plans.poll_jobs import poll_schedule_check

T0 = datetime(2026, 3, 2, 23, 58, 0, tzinfo=timezone.utc)
A_POLLS = [0, 30, 45, 75, 105, 200, 230]
B_POLLS = [10, 500]


def _poll(delivery_id, seconds, client, hint=None, items=True):
    listed = [{"client_id": client, "message_id": f"m{delivery_id}", "nonce": "n"}] if items else []
    raw = json.dumps({"instructions": listed + ["not an object"]})
    return (delivery_id, T0 + timedelta(seconds=seconds), "poll", hint, raw)


def _write(spark, folder):
    conns = [("A", "tok", "polling", "https://s", "https://p", 30, T0 - timedelta(hours=1), None),
             ("B", "tok", "Webhook", "https://s", None, 0, T0 - timedelta(hours=1), None)]
    spark.createDataFrame(conns, "client_id string, token string, channel_type string, saas_url string, "
                                 "poll_url string, poll_interval_seconds int, created_at timestamp, "
                                 "connected_at timestamp").write.parquet(f"{folder}/connections.parquet")
    rows = [_poll(i, s, "A") for i, s in enumerate(A_POLLS)]
    rows[3] = _poll(3, A_POLLS[3], None, hint="A", items=False)
    rows += [_poll(100 + i, s, "B") for i, s in enumerate(B_POLLS)]
    rows.append((999, T0, "push", "A", json.dumps({"client_id": "A"})))
    spark.createDataFrame(rows, "delivery_id long, received_at timestamp, channel string, client_hint string, "
                                "raw string").write.parquet(f"{folder}/envelopes.parquet")


def _expected(polls, interval):
    out = {}
    prev = None
    for s in polls:
        day = (T0 + timedelta(seconds=s)).date()
        e = out.setdefault(day, {"polls": 0, "early": 0, "missed": 0})
        e["polls"] += 1
        if prev is not None and interval:
            gap = s - prev
            e["early"] += gap < 0.9 * interval
            e["missed"] += gap > 2 * interval
        prev = s
    return out


def test_poll_schedule_matches_direct_count(spark, tmp_path):
    _write(spark, str(tmp_path))
    got = {(r.client_id, r.day): r for r in poll_schedule_check(spark, str(tmp_path)).collect()}
    want_a = _expected(A_POLLS, 30)
    for day, e in want_a.items():
        r = got[("A", day)]
        assert (r.polls, r.early_polls, r.missed_gaps) == (e["polls"], e["early"], e["missed"])
        assert r.status == ("too_frequent" if e["early"] else "missed_polls" if e["missed"] else "on_schedule")
        assert r.expected_polls == 2880
    for day, e in _expected(B_POLLS, 0).items():
        r = got[("B", day)]
        assert r.polls == e["polls"] and r.status == "unexpected_channel" and r.channel_type == "webhook"
    assert len(got) == len(want_a) + len(_expected(B_POLLS, 0))
