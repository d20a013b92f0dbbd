"""Reports on what left unmasked and on gaps in protection, against plain loops. All people, bodies and rules are made up for the tests."""

import json
import os
from datetime import timedelta

from pyspark.sql import functions as F
from test_replay import T0, build, stored, ts

from maskspark.functions import jsonfields
from maskspark.functions.jsonmask import RuleSet
from maskspark.operators import instructions as ins
from maskspark.plans import exposure_jobs as ex
from maskspark.plans import replay_jobs

EMAIL = {"rule_id": "r-e", "key": "email", "match_type": "exact", "mask_strategy": "email_domain_only"}
LAST4 = {"rule_id": "r-p", "key": "/^phone/", "match_type": "regex", "pattern": "/^phone/", "mask_strategy": "last4_only"}
FIRST = {"rule_id": "r-0", "key": "0", "match_type": "exact", "mask_strategy": "full_redact"}
BLOCK = {"blocked_routes": [{"method": "GET", "path": "/closed/*"}]}


def deep(levels, value):
    for _ in range(levels):
        value = {"d": value}
    return value


def test_field_counts_follow_the_depth_limit():
    rules = RuleSet([EMAIL, FIRST])
    text = json.dumps({"user": {"email": "a@b.test", "n": 0}, "list": ["x", "y", None], "email": {"email": None}, "in": deep(19, {"email": "c@d.test"}),
                       "below": deep(20, {"email": "e@f.test"})})
    assert {f["field"]: (f["sent"], f["masked"]) for f in jsonfields.field_counts(text, rules)} == {
        "user.email": (1, 1), "user.n": (1, 0), "list.*": (2, 1), "in" + ".d" * 19 + ".email": (1, 1), "below" + ".d" * 20 + ".email": (1, 0)}
    # Half a surrogate pair cannot be written again, so the body is sent as it was.
    assert jsonfields.field_counts('{"email": "\\ud800@", "x": "\\ud800"}', rules) == [
        {"field": "email", "sent": 1, "masked": 0}, {"field": "x", "sent": 1, "masked": 0}]
    assert [jsonfields.field_counts(t, rules) for t in (None, "", "7", '{"a"', "{}", "[[]]")] == [[]] * 6
    assert jsonfields.field_counts('{"email": 1, "email": 2}', None) == [{"field": "email", "sent": 1, "masked": 0}]


def test_changes_are_those_of_the_text():
    rules = RuleSet([EMAIL, LAST4])
    cases = {'{"phone": "123", "phone2": 12345, "email": "****@b.test", "x": null}': (3, 1), "plain": (1, 0), "": (1, 0), None: (0, 0), "[]": (0, 0),
             '["a", {"email": true}]': (2, 1), '{"email": 1, "b": "\\ud800"}': (2, 2)}
    for text, want in cases.items():
        assert tuple(jsonfields.change_counts(text, rules).values()) == want, text


def test_addresses_are_string_values():
    text = '{"k@k.test": [" a@b.test\\n", 7, {"x": "a@b.test"}], "y": "no", "z": "\\ud800@b.test", "y": "c@d.test"}'
    assert jsonfields.addresses(text) == [" a@b.test\n", "a@b.test", "c@d.test"]
    assert jsonfields.addresses('"a@b.test"') == ["a@b.test"]
    assert [jsonfields.addresses(t) for t in (None, "", "a@b.test", '{"a@b.test": 1')] == [[]] * 4


def test_people_found_in_bodies(spark):
    people = spark.createDataFrame(
        [("A", 1, "Ann@B.test "), ("A", 1, "ann@c.test"), ("A", 2, "ann@b.test"), ("A", 3, None), ("A", 4, "none"), ("A", 5, "eve@b.test"), ("B", 1, "ann@b.test")],
        "client_id string, profile_id long, email string")
    bodies = [(1, "A", '{"to": ["ann@b.test", "ANN@C.TEST"]}'), (1, "A", '{"to": ["ann@b.test", "ANN@C.TEST"]}'), (2, "A", '"ann@c.test"'),
              (3, "A", '{"eve@b.test": "none"}'), (4, "A", None), (5, "C", '["ann@b.test"]')]
    sent = spark.createDataFrame([(i, c, ts(T0 + i), b) for i, c, b in bodies], "request_id long, client_id string, ts timestamp, body string")
    got = {(r.client_id, r.profile_id): (r.requests, r.t0 - T0, r.t1 - T0) for r in ex.people_in(sent, people).select(
        "*", F.unix_seconds("first_ts").alias("t0"), F.unix_seconds("last_ts").alias("t1")).collect()}
    assert got == {("A", 1): (2, 1, 2), ("A", 2): (1, 1, 1)}


def test_endpoint_labels(spark):
    paths = {"/api/v1/users/12/": "api/v1/users/{id}", "/7?x=1/2": "{id}", "/": "/", "/1/2/3a/4": "{id}/{id}/3a/{id}", "": "/"}
    rows = spark.createDataFrame([(p,) for p in paths], "path string").select("path", ex.endpoint_label(F.col("path")).alias("label")).collect()
    assert {r.path: r.label for r in rows} == paths


def test_changed_values_by_the_rules_of_each_rows_time(spark):
    store, _ = build(spark, [("A", "i", ts(T0 - 9), stored("i", 1, T0, T0 + 100, [EMAIL, LAST4, FIRST]))], [])
    schema = ("profile_id long, client_id string, updated_at timestamp, email string, phone long, flag boolean, address struct<email:string,zip:string>, "
              "tags array<string>, attrs map<string,string>, extra_json string")
    full = ("a@b.test", 123, True, ("c@d.test", None), ["x", None, "y"], {"phone": "12345", "k": "v"}, '{"email": "e@f.test", "n": 1}')
    rows = [(1, "A", ts(T0 + 5), *full), (1, "A", ts(T0 + 5), *full), (2, "A", ts(T0 + 101), *full), (3, "B", ts(T0), *full),
            (4, "A", ts(T0), None, None, None, None, [], None, None)]
    got = {(r.client_id, r.column_name): (r.n_values, r.n_changed) for r in ex.changed_values(
        spark.createDataFrame(rows, schema), store, "updated_at", ("profile_id", "client_id", "updated_at"), ("extra_json",)).collect()}
    sizes = {"email": 1, "phone": 1, "flag": 1, "address": 1, "tags": 2, "attrs": 2, "extra_json": 2}
    changed = {"email": 1, "address": 1, "tags": 1, "attrs": 1, "extra_json": 1}
    assert got == {("A", c): (3 * n, 2 * changed.get(c, 0)) for c, n in sizes.items()} | {("B", c): (n, 0) for c, n in sizes.items()}


def test_impact_of_open_breakers(spark):
    body = '{"email": "a@b.test", "phone": "1"}'
    store, requests = build(
        spark, [("A", "i", ts(T0 - 9), stored("i", 1, T0, T0 + 100, [EMAIL, LAST4], [BLOCK]))],
        [(n, ts(T0 + at), client, "GET", path, kind, body, {}, 1.0) for n, at, client, path, kind in [
            (1, 10, "A", "/x", "application/json"), (1, 10, "A", "/x", "application/json"), (2, 12, "A", "/closed/1", "application/json"),
            (3, 14, "A", "/x", "text/html"), (4, 20, "A", "/x", "application/json"), (5, 10, "B", "/x", "application/json"), (6, 130, "A", "/x", "application/json")]])
    windows = spark.createDataFrame([("A", ts(T0 + 10), ts(T0 + 20)), ("A", ts(T0 + 120), ts(T0 + 180)), ("B", ts(T0 + 50), ts(T0 + 60))],
                                    "client_id string, window_start timestamp, window_end timestamp")
    got = {(r.client_id, r.at - T0): tuple(r)[3:7] for r in ex.bypass_impact(requests, store, windows).withColumn("at", F.unix_seconds("window_start")).collect()}
    assert got == {("A", 10): (3, 1, 1, 2), ("A", 120): (1, 0, 0, 0), ("B", 50): (0, 0, 0, 0)}


def test_requests_before_a_late_instruction(spark):
    bodies = [("A", "late", 60, 1, stored("late", 1, T0, T0 + 40, [EMAIL], [BLOCK])), ("A", "late", 90, 2, stored("late", 1, T0, T0 + 900, [EMAIL])),
              ("A", "early", -5, 3, stored("early", 1, T0, T0 + 900, [EMAIL])), ("B", "ages", 30, 4, stored("ages", 1, -(2 ** 62), T0 + 900, [], [BLOCK])),
              ("A", "void", 60, 5, stored("void", 1, T0, T0 - 1, [EMAIL]))]
    raw = spark.createDataFrame([(c, ts(T0) + timedelta(seconds=at), d, 0, v) for c, _, at, d, v in bodies],
                                "client_id string, received_at timestamp, delivery_id long, pos int, value string")
    log = [(n, at, client, path, kind, '{"email": "a@b.test"}' if n != 5 else '{"e": 1}') for n, at, client, path, kind in [
        (1, 0, "A", "/x", "application/json"), (1, 0, "A", "/x", "application/json"), (2, 40, "A", "/closed/1", "application/json"), (3, 41, "A", "/x", "application/json"),
        (4, 7, "A", "/x", "text/html"), (5, 7, "A", "/x", "application/json"), (6, 29, "B", "/closed/1", "application/json"), (7, 30, "B", "/x", "application/json")]]
    requests = spark.createDataFrame([(n, ts(T0 + at), c, "GET", p, k, b) for n, at, c, p, k, b in log],
                                     "request_id long, ts timestamp, client_id string, method string, path string, content_type string, body string")
    got = {r.instruction_id: tuple(r)[2:] for r in ex.late_exposure(ins.with_stored_value(raw, "value"), requests).collect()}
    assert got == {"late": (60, 4, 1, 1), "ages": (T0 + 30 + 2 ** 62, 1, 1, 0)}


def test_data_map_masks_what_the_replay_masks(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    mapped = ex.endpoint_data_map(spark, base).agg(F.sum("sent").alias("sent"), F.sum("masked").alias("masked"), F.count_if(F.col("masked") > F.col("sent")).alias("bad")).first()
    hits = replay_jobs.replay_frame(spark, base).where("outcome = 'applied'").dropDuplicates(["request_id"]).agg(F.sum(F.size("_m.hits"))).first()[0]
    assert 0 < mapped.masked == hits < mapped.sent and mapped.bad == 0


def test_changes_count_every_profile_value(spark, tiny):
    found = ex.masked_profile_diff(spark, tiny).where("column_name = 'email'").agg(F.sum("n_values")).first()[0]
    assert found == spark.read.parquet(f"{tiny}/profiles.parquet").where("email is not null").count()
