import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from maskspark.operators import breaker
from maskspark.operators.verify import nonce_decisions

T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)


def _nonce_brute(rows):
    out, last = {}, {}
    for d, p, c, n, ts in sorted(rows, key=lambda r: (r[4], r[0], r[1])):
        sec = int((ts - datetime(1970, 1, 1, tzinfo=timezone.utc)).total_seconds() // 1)
        key = (c, n)
        ok = key not in last or sec - last[key] >= 300
        if ok:
            last[key] = sec
        out[(d, p)] = ok
    return out


def test_nonce_fixed_window_example(spark):
    secs = [0, 200, 299, 300, 301, 500]
    rows = [(i, 0, "C1", "n1", T0 + timedelta(seconds=s)) for i, s in enumerate(secs)]
    df = spark.createDataFrame(rows, "delivery_id long, pos int, client_id string, nonce string, received_at timestamp")
    got = {r.delivery_id: r.nonce_accepted for r in nonce_decisions(df).collect()}
    assert [got[i] for i in range(6)] == [True, False, False, True, False, False]


def test_nonce_uses_in_one_second_follow_exact_time(spark):
    # The later delivery id arrived earlier within the same second, so it is the accepted one.
    rows = [(1, 0, "C1", "n1", T0 + timedelta(seconds=10, microseconds=900_000)),
            (2, 0, "C1", "n1", T0 + timedelta(seconds=10, microseconds=100_000))]
    df = spark.createDataFrame(rows, "delivery_id long, pos int, client_id string, nonce string, received_at timestamp")
    got = {r.delivery_id: r.nonce_accepted for r in nonce_decisions(df).collect()}
    assert got == {1: False, 2: True}


def test_nonce_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(400):
        ts = T0 + timedelta(seconds=rnd.choice([rnd.randint(0, 3000), rnd.randint(0, 200000)]),
                            microseconds=rnd.randint(0, 999999))
        rows.append((i // 3, i % 3, rnd.choice(["A", "B"]), rnd.choice(["x", "y", ""]), ts))
    df = spark.createDataFrame(rows, "delivery_id long, pos int, client_id string, nonce string, received_at timestamp")
    got = {(r.delivery_id, r.pos): r.nonce_accepted for r in nonce_decisions(df).collect()}
    assert got == _nonce_brute(rows)


def test_nonce_that_never_rests(spark):
    # Gaps below the window length over two days: every decision depends on all earlier ones.
    rnd = random.Random(11)
    rows, t = [], T0
    for i in range(3000):
        t = t + timedelta(seconds=rnd.choice([1, 7, 40, 130, 299]), microseconds=rnd.randint(0, 999))
        rows.append((i, 0, "A", "", t))
    df = spark.createDataFrame(rows, "delivery_id long, pos int, client_id string, nonce string, received_at timestamp")
    got = {(r.delivery_id, r.pos): r.nonce_accepted for r in nonce_decisions(df).collect()}
    assert got == _nonce_brute(rows)


def _windows_brute(events, resets):
    out = []
    for c in sorted({e[1] for e in events}):
        ev = [e for e in events if e[1] == c and (e[3] == "trip" or (resets and e[3] == "reset"))]
        ev.sort(key=lambda e: (e[2], 0 if e[3] == "reset" else 1, e[0]))
        cur = None
        for _, _, ts, kind in ev:
            if kind == "reset":
                if cur and cur[2] > ts:
                    cur[2] = ts
                if cur:
                    out.append(tuple(cur))
                cur = None
                continue
            if cur and (ts - cur[1]) <= timedelta(seconds=60):
                cur[1], cur[2], cur[3] = ts, ts + timedelta(seconds=60), cur[3] + 1
            else:
                if cur:
                    out.append(tuple(cur))
                cur = [ts, ts, ts + timedelta(seconds=60), 1, c]
        if cur:
            out.append(tuple(cur))
    return sorted((w[4], w[0], w[2], w[3]) for w in out)


def test_breaker_windows_match_brute_force(spark):
    rnd = random.Random(3)
    events, t = [], T0
    for i in range(600):
        t = t + timedelta(seconds=rnd.choice([1, 30, 59, 60, 61, 600, 5000]))
        events.append((i, rnd.choice(["A", "B", "C"]), t, rnd.choice(["trip"] * 6 + ["reset", "RESET", "trip "])))
    df = spark.createDataFrame([(e[0], e[1], e[2], e[3], "r") for e in events],
                               "event_id long, client_id string, ts timestamp, kind string, reason string")
    for resets in (False, True):
        got = sorted((r.client_id, r.window_start.replace(tzinfo=timezone.utc), r.window_end.replace(tzinfo=timezone.utc), r.trips)
                     for r in breaker.open_windows(df, with_resets=resets).collect())
        want = [(c, s.replace(tzinfo=timezone.utc), e.replace(tzinfo=timezone.utc), n)
                for c, s, e, n in _windows_brute(events, resets)]
        assert got == want


def test_reset_at_same_instant_comes_first(spark):
    rows = [(1, "A", T0, "trip", "a"), (2, "A", T0 + timedelta(seconds=30), "reset", None),
            (3, "A", T0 + timedelta(seconds=30), "trip", "b")]
    df = spark.createDataFrame(rows, "event_id long, client_id string, ts timestamp, kind string, reason string")
    w = sorted((r.window_start, r.window_end, r.trips) for r in breaker.open_windows(df).collect())
    assert [(e - s).total_seconds() for s, e, _ in w] == [30.0, 60.0]
