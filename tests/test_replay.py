import json
import random
from datetime import datetime, timezone

from pyspark.sql import functions as F

from maskspark.operators import epochs as ep
from maskspark.operators import instructions as ins
from maskspark.operators import rules as rl
from maskspark.plans import replay_jobs

T0 = 1772582400  # 2026-03-04 00:00:00 UTC


def ts(sec: int, micros: int = 0) -> datetime:
    return datetime.fromtimestamp(sec, tz=timezone.utc).replace(microsecond=micros)


def stored(iid, priority, eff, exp, mask_rules=(), route_blocks=(), headers=None):
    return json.dumps({"instruction_id": iid, "instruction_type": "mixed", "priority": priority,
                       "effective_at": eff, "expires_at": exp, "mask_rules": list(mask_rules),
                       "route_blocks": list(route_blocks), "inject_headers": headers or []})


def build(spark, store_rows, request_rows):
    store = spark.createDataFrame(
        [(f"instruction:{c}:{i}", c, i, w, v) for c, i, w, v in store_rows],
        "store_key string, client_id string, instruction_id string, written_at timestamp, value string")
    requests = spark.createDataFrame(
        request_rows,
        "request_id long, ts timestamp, client_id string, method string, path string, content_type string, "
        "body string, headers map<string,string>, latency_ms double")
    return store, requests


def run(spark, store, requests):
    epochs = replay_jobs.replay_epochs(store, requests)
    d = replay_jobs.decide(requests, epochs, None)
    return {r.request_id: r for r in d.collect()}


def test_outcomes_headers_and_masking(spark):
    # Instructions and requests below are made up for the test.
    email = {"rule_id": "r-e", "key": "email", "match_type": "exact", "mask_strategy": "email_domain_only"}
    card = {"rule_id": "r-c", "key": "", "match_type": "regex", "pattern": "/^card/", "mask_strategy": "partial_last4"}
    block = {"blocked_routes": [{"method": "post", "path": "/api/*/search"}, {"path": "[!h]ealth"}],
             "response_status": 451}
    store_rows = [
        ("C", "i-a", ts(T0 - 10), stored("i-a", 10, T0, T0 + 100, [email], [], {"X-Frame-Options": "DENY"})),
        ("C", "i-b", ts(T0 - 10), stored("i-b", 50, T0, T0 + 50, [card], [block], {"x-frame-options": "SAMEORIGIN"})),
        # A later version written inside the range replaces i-b from second T0+21 on.
        ("C", "i-b", ts(T0 + 20, 500), stored("i-b", 50, T0, T0 + 50, [], [], None)),
    ]
    body = '{"email": "a@b.test", "card_number": "4111 1111 1111 1234", "n": 1.0}'
    hdrs = {"X-Frame-Options": "ALLOW", "X-Request-Id": "q1"}
    request_rows = [
        (1, ts(T0 + 5), "C", "POST", "/api/v1/search", "application/json", body, hdrs, 1.23456),
        (2, ts(T0 + 5), "C", "GET", "//wealth", "application/json", body, hdrs, 0.5),
        (3, ts(T0 + 5), "C", "GET", "/health", "application/json; charset=utf-8", body, hdrs, None),
        (4, ts(T0 + 30), "C", "POST", "/api/v1/search", "application/json", body, hdrs, 1.0),
        (5, ts(T0 + 200), "C", "GET", "/x", "application/json", body, hdrs, 1.0),
        (6, ts(T0 + 5), "D", "GET", "/x", "application/json", body, hdrs, 1.0),
        (7, ts(T0 + 5), "C", "GET", "/health", "APPLICATION/JSON", body, hdrs, 1.0),
    ]
    store, requests = build(spark, store_rows, request_rows)
    out = run(spark, store, requests)
    assert out[1].outcome == "blocked" and out[1].response_status == 451
    assert out[1].block_instruction_id == "i-b"
    assert out[2].outcome == "blocked"
    assert out[3].outcome == "applied"
    assert json.loads(out[3].out_body) == {"email": "****@b.test", "card_number": "XXXX-XXXX-1234", "n": 1}
    # Both header instructions are active; the larger priority wins, names compared ignoring case.
    assert out[3].out_headers == {"X-Request-Id": "q1", "x-frame-options": "SAMEORIGIN"}
    assert out[4].outcome == "applied"
    assert json.loads(out[4].out_body)["card_number"] == "4111 1111 1111 1234"
    assert out[4].out_headers == {"X-Request-Id": "q1", "X-Frame-Options": "DENY"}
    assert out[5].outcome == "pass" and out[5].out_body == body
    assert out[6].outcome == "pass"
    assert out[7].outcome == "applied" and out[7].out_body == body


def test_unreadable_latest_version_hides_instruction(spark):
    store_rows = [
        ("C", "i-a", ts(T0 - 10), stored("i-a", 10, T0, T0 + 100)),
        ("C", "i-a", ts(T0 + 10), '{"truncated": '),
    ]
    request_rows = [
        (1, ts(T0 + 5), "C", "GET", "/x", None, None, {}, None),
        (2, ts(T0 + 15), "C", "GET", "/x", None, None, {}, None),
    ]
    store, requests = build(spark, store_rows, request_rows)
    out = run(spark, store, requests)
    assert out[1].outcome == "applied" and out[1].primary_type == "pii_mask"
    assert out[2].outcome == "pass"


def test_active_at_inclusive_bounds(spark):
    store_rows = [("C", "i-a", ts(T0 - 10), stored("i-a", 10, T0, T0 + 100))]
    store, _ = build(spark, store_rows, [])
    for t, expected in [(T0 - 1, 0), (T0, 1), (T0 + 100, 1), (T0 + 101, 0)]:
        assert ins.active_at(store, t).count() == expected


def test_telemetry_route_labels(spark):
    df = spark.createDataFrame([("/api/v1/x/?q=1",), ("//",), ("/a//b/",), ("",)], "path string")
    got = [r.r for r in df.select(replay_jobs.telemetry_route(F.col("path")).alias("r")).collect()]
    assert got == ["api/v1/x", "/", "a//b", "/"]


def test_far_expiry_and_unused_epochs_cost_nothing(spark):
    """Instructions valid for ever, and one whose end is beyond 64 bits, next to requests of a few seconds."""
    far = [("C", f"i-{n}", ts(T0 - 10), stored(f"i-{n}", n, T0 + n, 10 ** 25 if n == 7 else 253_402_300_799 - n, [], [], {f"X-{n}": "1"}))
           for n in range(40)]
    rows = [(n, ts(T0 + n), "C", "GET", "/x", "text/html", None, {}, 1.0) for n in (0, 3, 30, 100)]
    store, requests = build(spark, far, rows)
    epochs = replay_jobs.replay_epochs(store, requests)
    assert {r.epoch_start: r.n_active for r in epochs.epochs.collect()} == {T0: 1, T0 + 3: 4, T0 + 30: 31, T0 + 39: 40}
    assert {i: len(r.out_headers) for i, r in run(spark, store, requests).items()} == {0: 1, 3: 4, 30: 31, 100: 40}
    latest = ins.latest_store_rows(store)
    counts = ep.rule_epochs(latest.select("client_id", "instruction_id", ins.version_mark().alias("mark"),
                                          F.col("inst.effective_at").alias("lo"), F.col("inst.expires_at").alias("hi"), "inst")).collect()
    assert max(r.n_active for r in counts) == 40 and len(counts) == 79
    assert all((r.epoch_start < r.epoch_end) and not r.has_mask_rules for r in counts)


def test_a_set_that_comes_back_is_resolved_once(spark):
    """Two standing instructions and a short one that returns every 10 seconds, with the same text each time."""
    mask = {"rule_id": "r", "key": "email", "match_type": "exact"}
    standing = [("C", f"i-{n}", ts(T0 - 10), stored(f"i-{n}", n, 0, T0 + 9_000, [mask], [], {f"X-{n}": "1"})) for n in (1, 2)]
    short = stored("i-3", 3, 0, T0 + 9_000, [], [], {"X-3": "1"})
    returning = [("C", "i-3", ts(T0 + n * 5), short if n % 2 else None) for n in range(200)]
    store, requests = build(spark, standing + returning,
                            [(n, ts(T0 + n * 3), "C", "GET", "/x", "text/html", None, {}, 1.0) for n in range(320)])
    found = replay_jobs.replay_epochs(store, requests)
    assert found.epochs.count() == 192 and found.sets.count() == 2
    out = run(spark, store, requests)
    for n in range(320):
        assert set(out[n].out_headers) == ({"X-1", "X-2", "X-3"} if n * 3 // 5 % 2 else {"X-1", "X-2"}), n


def test_epochs_equal_a_look_at_each_second(spark):
    draw = random.Random(7)
    rows = [(c, f"i-{draw.randint(0, 6)}", ts(T0 + draw.randint(-5, 40)),
             draw.choice([None, stored("x", draw.randint(0, 3), T0 + draw.randint(0, 30), T0 + draw.randint(10, 60), [], [], {f"X-{n % 4}": str(n % 3)})]))
            for c in "AB" for n in range(40)]
    seconds = [(n, ts(T0 + n // 2), "AB"[n % 2], "GET", "/x", "text/html", None, {}, 1.0) for n in range(140)]
    store, requests = build(spark, rows, seconds)
    out = run(spark, store, requests)
    for t in range(0, 70, 7):
        merged = rl.header_map(ins.active_at(store, T0 + t), ["client_id"]).collect()
        want = {r.client_id: r.inject for r in merged}
        assert [out[2 * t + i].out_headers for i in (0, 1)] == [want.get(c, {}) for c in "AB"], t


def test_jobs_without_bodies_do_not_read_them(spark, tmp_path):
    store, requests = build(spark, [("a", "i1", ts(T0), stored("i1", 1, T0, T0 + 60))],
                            [(1, ts(T0 + 5), "a", "GET", "/x", "application/json", "{}", {}, 0.5)])
    events = spark.createDataFrame([(1, "a", ts(T0), "trip", None)], "event_id long, client_id string, ts timestamp, kind string, reason string")
    for name, rows in (("instruction_store", store), ("requests", requests), ("breaker_events", events)):
        rows.write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in (replay_jobs.blocked_route_summary, replay_jobs.request_block_phase, replay_jobs.response_headers):
        plan = job(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
        assert "request_id" in plan and "body" not in plan
