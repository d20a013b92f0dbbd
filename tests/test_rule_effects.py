"""Effects of stored rules: matched keys, blocked routes, whole bodies in the store."""

import json
from datetime import datetime, timezone
from fnmatch import fnmatchcase

from pyspark.sql import functions as F

from maskspark.operators import instructions as ins
from maskspark.plans import instruction_jobs, replay_jobs

T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)


def _store(spark, bodies):
    rows = [(client, inst, T0, json.dumps(body)) for client, inst, body in bodies]
    return spark.createDataFrame(rows, "client_id string, instruction_id string, written_at timestamp, value string")


def test_route_effects_add_up(spark, data_root):
    folder = f"{data_root}/sf0.01"
    effects = replay_jobs.route_block_effect(spark, folder).collect()
    assert all(r.decided <= r.matched for r in effects)
    blocked = replay_jobs.route_block_first(spark, folder).where("blocked").select("request_id").distinct().count()
    assert sum(r.decided for r in effects) == blocked > 0


def test_route_effects_match_brute_force(spark, tmp_path):
    def route(method, path):
        return {"method": method, "path": path}
    times = {"effective_at": int(T0.timestamp()), "expires_at": int(T0.timestamp()) + 10}
    first = {**times, "priority": 1, "route_blocks": [{"blocked_routes": [route("get", "/a/*"), route("get", "/a/*"), route("PUT", "b")]}]}
    second = {**times, "priority": 2, "route_blocks": [{"blocked_routes": [route(None, "a/?"), route("GET", "/c")]}]}
    _store(spark, [("A", "i1", first), ("A", "i2", second)]).write.parquet(f"{tmp_path}/instruction_store.parquet")
    requests = [(1, "A", "GET", "/a/1"), (1, "A", "GET", "/a/1"), (2, "A", "get", "a/12"), (3, "A", "PUT", "/b"),
                (4, "A", "GET", "/c/"), (5, "B", "GET", "/a/1")]
    (spark.createDataFrame(requests, "request_id long, client_id string, method string, path string")
     .withColumn("ts", F.lit(T0)).write.parquet(f"{tmp_path}/requests.parquet"))
    want = {}
    listed = [("i1", "GET", "/a/*"), ("i1", "PUT", "b"), ("i2", "GET", "a/?"), ("i2", "GET", "/c")]
    for _, client, method, path in sorted(set(requests)):
        hits = [r for r in listed if client == "A" and r[1] == method.upper() and fnmatchcase(path.lstrip("/"), r[2].lstrip("/"))]
        for place, r in enumerate(hits):
            matched, decided = want.get(r, (0, 0))
            want[r] = (matched + 1, decided + (place == 0))
    got = {(r.instruction_id, r.route_method, r.route_path): (r.matched, r.decided)
           for r in replay_jobs.route_block_effect(spark, str(tmp_path)).collect()}
    assert got == {r: want.get(r, (0, 0)) for r in listed}


def test_targets_and_checksum_survive_the_round_trip(spark):
    body = {"instruction_id": "i", "targets": {"routes": {"include": ["/x/*"], "exclude": ["/x/y"]}, "http_methods": ["PUT"]},
            "checksum": "c0ffee", "rules": []}
    df = spark.createDataFrame([(json.dumps(body),), ('{"instruction_id":"j"}',)], "payload string")
    read = ins.with_message_payload(df, "payload").withColumn("text", ins.serialize_instruction(F.col("inst")))
    rows = ins.with_stored_value(read, "text", "again").orderBy("inst.instruction_id").collect()
    assert all(r.inst == r.again for r in rows)
    got = rows[0].again
    assert (got.include_routes, got.exclude_routes, got.http_methods, got.checksum) == (["/x/*"], ["/x/y"], ["PUT"], "c0ffee")
    assert rows[1].again.http_methods == ["GET", "POST", "PUT", "PATCH", "DELETE"]


def test_store_versions_add_up_and_a_repeated_batch_counts_once(spark, tmp_path):
    def merged(second, priority, n):
        return (spark.createDataFrame([("A", "i", second, priority, n)], "client_id string, instruction_id string, s long, p int, versions long")
                .select("client_id", "instruction_id", F.timestamp_seconds("s").alias("received_at"),
                        F.struct(F.col("p").alias("priority")).alias("inst"), "versions"))
    path = str(tmp_path / "store")
    instruction_jobs.upsert_store(merged(20, 1, 2), path, batch=0)
    for _ in range(2):
        instruction_jobs.upsert_store(merged(10, 9, 3), path, batch=1)
    row = instruction_jobs.read_store(spark, path).first()
    assert (row.inst.priority, row.versions) == (1, 5)
