import json
import random
from datetime import datetime, timezone

from pyspark.sql import functions as F

from maskspark.functions.jsonmask import RuleSet, mask_document
from maskspark.operators import instructions as ins
from maskspark.operators import rules as rl
from maskspark.operators.in_force import document_keys
from maskspark.plans import replay_jobs
from maskspark.plans.masking_jobs import client_rules_at

T0 = 1772582400  # 2026-03-04 00:00:00 UTC
STEP = 40_000  # Seconds between requests, so that they lie in several days.


def _tables(spark, instructions: int, requests: int):
    """Overlapping instructions of one client and requests in between, all made up for the test."""
    draw = random.Random(3)
    kinds = [{"key": k} for k in ("email", "phone", "0", "never")] + [{"match_type": "regex", "pattern": p} for p in ("/^e/", "/one$/", "/[/")]
    rows = []
    for n in range(instructions):
        start = T0 + draw.randint(-STEP, requests * STEP)
        rules = [{"rule_id": f"r{n}-{i}", "mask_strategy": draw.choice(["full_redact", "hash_stable", "last4_only"]), **draw.choice(kinds)}
                 for i in range(draw.randint(0, 3))]
        blocks = [{"blocked_routes": [{"method": draw.choice(["GET", "put"]), "path": f"/{draw.randint(0, 30)}*"}], "response_status": 400 + n}]
        body = {"priority": draw.choice([None, 1, 2]), "effective_at": start, "expires_at": start + draw.randint(0, 3 * STEP), "mask_rules": rules,
                "route_blocks": blocks if n % 3 == 0 else [], "inject_headers": {draw.choice(["X-A", "x-a", "X-B"]): str(n)}}
        rows.append(("C", f"i-{n}", datetime.fromtimestamp(T0 - 2 * STEP, timezone.utc), json.dumps(body)))
    store = spark.createDataFrame(rows, "client_id string, instruction_id string, written_at timestamp, value string")
    body = json.dumps({"email": "a@b.test", "phone": "5550100", "tags": ["x", {"eone": 1.0}]})
    log = spark.createDataFrame([(n, datetime.fromtimestamp(T0 + n * STEP, timezone.utc), "C", "GET", f"/{n}", "application/json", body, {"q": "1"}, 1.0)
                                 for n in range(requests)], "request_id long, ts timestamp, client_id string, method string, path string, "
                                "content_type string, body string, headers map<string,string>, latency_ms double")
    return store, log, body


def test_requests_get_only_the_rules_that_concern_them(spark):
    store, log, body = _tables(spark, 300, 12)
    found = replay_jobs.replay_epochs(store, log)
    rows = {r.request_id: r for r in replay_jobs.decide(log, found, None).collect()}
    # Five keys and two usable patterns, and the first rule of all.
    assert max(len(r.rules or []) for r in rows.values()) <= 8
    assert found.versions.count() <= 300
    for n in range(0, 12, 3):
        active = ins.active_at(store, T0 + n * STEP)
        whole = active.select("client_id").distinct().join(rl.resolve(active, ["client_id"]), "client_id", "left").join(
            rl.route_list(active, ["client_id"]), "client_id", "left").join(rl.header_map(active, ["client_id"]), "client_id", "left")
        want = whole.select("inject", F.size("rules").alias("size"), rl.rules_json(F.col("rules")).alias("rules"),
                            rl.first_route(F.col("routes"), F.lit("GET"), F.lit(f"/{n}"))["instruction_id"].alias("block")).first()
        assert want.size > 20 and rows[n].block_instruction_id == want.block
        if want.block is None:
            assert rows[n].out_body == mask_document(body, RuleSet(json.loads(want.rules)))[0]
            assert rows[n].out_headers == {"q": "1", **want.inject}


def test_profiles_are_masked_by_one_rule_per_matcher(spark):
    store, _, body = _tables(spark, 300, 12)
    rules = client_rules_at(store, T0 + 6 * STEP).first()
    whole = rl.resolve(ins.active_at(store, T0 + 6 * STEP), ["client_id"]).select("rules", rl.rules_json(F.col("rules")).alias("rules_json")).first()
    # Four keys and three patterns.
    assert len(rules.rules) == 7 < len(whole.rules)
    by_short, by_whole = (mask_document(body, RuleSet(json.loads(r.rules_json))) for r in (rules, whole))
    assert by_short[:3] == by_whole[:3]
    assert [rules.rules[i].rule_id for i in by_short[3]] == [whole.rules[i].rule_id for i in by_whole[3]]


def test_keys_at_any_depth():
    assert document_keys('{"a": [{"b": null}, 2], "c": {}}') == {"a", "0", "1", "b", "c"}
    assert document_keys("[" * 100_000) == document_keys("3") == document_keys(None) == set()
