"""Replay of the request log against the rules in force at each request.

For every logged request, at ``t = floor(ts)``:

1. ``bypass``  the client's breaker was open (all processing skipped);
2. ``pass``    no instruction of the client was in force;
3. ``blocked`` a blocked route of an instruction in force matches the
               request (first match by priority, instruction id, block
               position, route position); status defaults to 503;
4. ``applied`` otherwise: merged headers are set on the response and JSON
               bodies are masked with the resolved rule list.

Instruction versions come from the store dump: a version written at ``w``
answers reads from ``ceil(w)`` until the next version of the same key.
Requests and versions are sorted together by client and time, and each request
gets the rules, the route and the headers that concern it
(:mod:`maskspark.operators.in_force`), not all that was in force.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from maskspark.functions.jsonmask import mask_json_udf
from maskspark.functions.timecols import SECONDS_PER_DAY, epoch_seconds, utc_day
from maskspark.operators import breaker
from maskspark.operators import epochs as ep
from maskspark.operators import instructions as ins
from maskspark.operators import rules as rl
from maskspark.operators.in_force import with_rules_in_force
from maskspark.operators.intervals import bucket_of
from maskspark.operators.sequence import with_running_sums
from maskspark.session import output_root, stage
from maskspark.sources.tables import read_table

DEFAULT_BLOCK_STATUS = 503
JSON_CONTENT_TYPE = "application/json"
REPLAY_COLUMNS = ["request_id", "outcome", "response_status", "headers", "body", "telemetry"]


def replay_output(d: DataFrame) -> DataFrame:
    """The response columns of replayed rows."""
    return d.select("request_id", "outcome", "response_status", F.col("out_headers").alias("headers"),
                    F.col("out_body").alias("body"), "telemetry")


def replay_epochs(store: DataFrame, requests: DataFrame) -> ep.RuleEpochs:
    """Versions of the store dump in force at some request, honouring when each was written."""
    points = requests.select("client_id", epoch_seconds("ts").alias("t"))
    intervals = ep.cut_to_points(stage(ins.active_intervals(store)), points)
    epochs = ep.epochs_at(intervals, points.distinct())
    return ep.RuleEpochs(stage(ep.compiled_versions(intervals), "versions"), epochs, ep.resolved_sets(ep.set_members(epochs, intervals)))


def with_epoch(requests: DataFrame, found: ep.RuleEpochs) -> DataFrame:
    """Attach what was in force at floor(ts) and concerns the request (null columns when nothing does)."""
    documents = ["body"] if "body" in requests.columns else []
    joined = with_rules_in_force(requests, found.versions, epoch_seconds("ts"), documents, F.col("method"), F.col("path"))
    return joined.withColumn("rules_json", F.when(F.col("rules").isNotNull(), rl.rules_json(F.col("rules"))))


def maskable(content_type: Column) -> Column:
    return F.coalesce(F.contains(content_type, F.lit(JSON_CONTENT_TYPE)), F.lit(False))


def primary_type(has_mask: Column, has_headers: Column) -> Column:
    return (F.when(F.coalesce(has_mask, F.lit(False)), F.lit("pii_mask"))
            .when(F.coalesce(has_headers, F.lit(False)), F.lit("header_inject"))
            .otherwise(F.lit("pii_mask")))


def judge(requests: DataFrame, epochs: ep.RuleEpochs, windows: DataFrame | None) -> DataFrame:
    """Per request row: outcome, block and bookkeeping columns. Needs neither headers nor body."""
    req = breaker.gate(requests, windows) if windows is not None else requests.withColumn("bypassed", F.lit(False))
    req = with_epoch(req, epochs)
    route = F.when(F.col("_active"), rl.first_route(F.col("routes"), F.col("method"), F.col("path")))
    req = req.withColumn("_route", route)
    outcome = (F.when(F.col("bypassed"), F.lit("bypass"))
               .when(~F.col("_active"), F.lit("pass"))
               .when(F.col("_route").isNotNull(), F.lit("blocked"))
               .otherwise(F.lit("applied")))
    status = F.when(F.col("outcome") == "blocked",
                    F.coalesce(F.col("_route.response_status"), F.lit(DEFAULT_BLOCK_STATUS)))
    return (req.withColumn("outcome", outcome)
            .withColumn("response_status", status.cast("int"))
            .withColumn("telemetry", F.col("outcome").isin("blocked", "applied"))
            .withColumn("block_instruction_id", F.col("_route.instruction_id"))
            .withColumn("primary_type", primary_type(F.col("_has_mask"), F.col("_has_headers"))))


def response_headers_of() -> Column:
    """Headers of a judged row's response."""
    return F.when(F.col("outcome") == "applied", rl.apply_headers(F.col("headers"), F.col("inject"))).otherwise(F.col("headers"))


def decide(requests: DataFrame, epochs: ep.RuleEpochs, windows: DataFrame | None) -> DataFrame:
    """Per request row: outcome, block, headers, masked body and bookkeeping columns."""
    req = judge(requests, epochs, windows)
    need_mask = (F.col("outcome") == "applied") & maskable(F.col("content_type")) & F.col("rules").isNotNull()
    masked = mask_json_udf(F.when(need_mask, F.col("body")), F.when(need_mask, F.col("rules_json")))
    req = req.withColumn("_m", F.when(need_mask, masked))
    body = F.when(need_mask & F.col("_m.masked"), F.col("_m.text")).otherwise(F.col("body"))
    return (req.withColumn("out_headers", response_headers_of())
            .withColumn("out_body", body)
            .withColumn("mask_failed", F.coalesce(need_mask & F.col("_m.failed"), F.lit(False))))


def _replay_inputs(spark: SparkSession, base_dir: str, with_breaker: bool) -> tuple[DataFrame, ep.RuleEpochs, DataFrame | None]:
    store = read_table(spark, base_dir, "instruction_store")
    windows = None
    if with_breaker:
        windows = stage(breaker.open_windows(read_table(spark, base_dir, "breaker_events"), with_resets=True))
    requests = read_table(spark, base_dir, "requests")
    return requests, replay_epochs(store, requests), windows


def replay_frame(spark: SparkSession, base_dir: str, with_breaker: bool = True) -> DataFrame:
    return decide(*_replay_inputs(spark, base_dir, with_breaker))


def judged_frame(spark: SparkSession, base_dir: str, with_breaker: bool = True, also: tuple[str, ...] = ()) -> DataFrame:
    """The replay's decisions for jobs that return no bodies.

    The requests are sorted together with the rules, and Spark cannot tell which
    columns that step needs.  Bodies, the bulk of the log, are left out here;
    ``also`` names further columns to keep.
    """
    requests, epochs, windows = _replay_inputs(spark, base_dir, with_breaker)
    return judge(requests.select("request_id", "client_id", "ts", "method", "path", "latency_ms", *also), epochs, windows)


def request_replay(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Whole replay: outcome, status, response headers, (masked) body and telemetry flag per row.

    Writes the replayed response table (replaced), appends the telemetry rows
    and records the mask failures below ``output_dir`` (a new folder per run
    when not given), and returns the response table.
    """
    out = output_root(spark, "request-replay", output_dir)
    write_replay(spark, base_dir, f"{out}/responses", f"{out}/telemetry", f"{out}/mask_failures")
    return spark.read.parquet(f"{out}/responses")


def write_replay(spark: SparkSession, base_dir: str, responses_path: str, telemetry_path: str,
                 failures_path: str) -> None:
    """Persist the replay: responses (overwrite), telemetry (append), mask failures (append)."""
    # Stage only what the three outputs read, not the rule arrays each row joined.
    d = stage(replay_frame(spark, base_dir).select(
        "request_id", "client_id", "ts", "method", "path", "latency_ms", "body", "outcome", "response_status",
        "out_headers", "out_body", "telemetry", "mask_failed", "primary_type"), "replay")
    replay_output(d).write.mode("overwrite").parquet(responses_path)
    telemetry_of(d).write.mode("append").parquet(telemetry_path)
    # The record of failures names the request and a hash: the body itself holds personal data.
    (failures_of(d).withColumn("body_sha256", F.sha2(F.col("unmasked_body"), 256)).drop("unmasked_body")
     .write.mode("append").parquet(failures_path))


def request_block_phase(spark: SparkSession, base_dir: str) -> DataFrame:
    """Request phase alone: bypass, pass or blocked (applied rows count as pass)."""
    d = judged_frame(spark, base_dir)
    return d.select("request_id",
                    F.when(F.col("outcome") == "applied", F.lit("pass")).otherwise(F.col("outcome")).alias("outcome"),
                    "response_status")


def route_block_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """First blocking route per request among its client's instructions in force at floor(ts).

    The breaker is not consulted and no body is touched: this is the route
    decision alone.  Order: priority, instruction id, block position, route
    position.  Unblocked rows (also rows without instructions) get
    ``blocked = false`` and null status and instruction id.
    """
    store = read_table(spark, base_dir, "instruction_store")
    requests = read_table(spark, base_dir, "requests").select("request_id", "client_id", "ts", "method", "path")
    req = with_epoch(requests, replay_epochs(store, requests))
    route = F.when(F.col("_active"), rl.first_route(F.col("routes"), F.col("method"), F.col("path")))
    req = req.withColumn("_route", route)
    blocked = F.col("_route").isNotNull()
    return req.select("request_id", blocked.alias("blocked"),
                      F.when(blocked, F.coalesce(F.col("_route.response_status"), F.lit(DEFAULT_BLOCK_STATUS)))
                      .cast("int").alias("response_status"),
                      F.col("_route.instruction_id").alias("instruction_id"))


def matched_requests(requests: DataFrame, versions: DataFrame) -> DataFrame:
    """Requests that each blocked route matched while its instruction was in force.

    Output: client_id, instruction_id, route_method, route_path, matched.  Requests are
    counted along the time of each pattern; a range then holds the difference
    of the totals at its ends, so that no request meets each route in force.
    """
    pattern = ["client_id", "method_u", "path_regex"]
    # A route listed twice in one instruction matches a request once.
    ranges = (versions.select("client_id", "instruction_id", "lo", "hi", F.explode("routes").alias("r"))
              .select(*pattern[:1], "instruction_id", "lo", "hi", "r.method_u", "r.path_regex", F.col("r.path").alias("route_path"))
              .where(F.col("path_regex").isNotNull()).distinct())
    listed = ranges.groupBy("client_id").agg(F.collect_set(F.struct("method_u", "path_regex")).alias("patterns"))
    hits = (requests.join(listed, "client_id")
            .select("client_id", epoch_seconds("ts").alias("at"), F.explode(rl.matching_routes(F.col("patterns"), F.col("method"), F.col("path"))).alias("p"))
            .groupBy("client_id", "p.method_u", "p.path_regex", "at").agg(F.count("*").alias("n")).withColumn("place", F.lit(1)))
    # Totals just before the first second and just after the last one.
    ends = ranges.select(*pattern, "instruction_id", "route_path", F.lit(0).cast("long").alias("n"), F.explode(F.array(
        F.struct(F.col("lo").alias("at"), F.lit(0).alias("place")), F.struct(F.col("hi").alias("at"), F.lit(2).alias("place")))).alias("e"))
    line = hits.unionByName(ends.select("*", "e.*").drop("e"), allowMissingColumns=True).withColumn("_day", bucket_of(F.col("at"), SECONDS_PER_DAY))
    totals = with_running_sums(line, pattern, "_day", ["at", "place"], {"n": "total"}).where(F.col("place") != 1)
    return (totals.groupBy("client_id", "instruction_id", F.col("method_u").alias("route_method"), "route_path")
            .agg(F.sum(F.when(F.col("place") == 2, F.col("total")).otherwise(-F.col("total"))).alias("matched")))


def route_block_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each blocked route ever stored, the requests it matched and those it decided while in force.

    Routes that matched nothing are dead; those that matched but decided
    nothing are shadowed by an earlier one.  The breaker is ignored and rows
    equal in request_id count once.
    """
    store = read_table(spark, base_dir, "instruction_store")
    bodies = ins.with_stored_value(store.select("client_id", "instruction_id", "value").distinct(), "value")
    keys = ["client_id", "instruction_id", "route_method", "route_path"]
    routes = (bodies.select("client_id", "instruction_id", F.explode("inst.route_blocks.blocked_routes").alias("b"))
              .select("client_id", "instruction_id", F.explode("b").alias("r"))
              .select("client_id", "instruction_id", F.upper(F.coalesce("r.method", F.lit("GET"))).alias("route_method"),
                      F.coalesce("r.path", F.lit("")).alias("route_path")).distinct())
    requests = (read_table(spark, base_dir, "requests").select("request_id", "client_id", "ts", "method", "path")
                .dropDuplicates(["request_id"]))
    found = replay_epochs(store, requests)
    first = F.get("routes", 0)
    decided = (with_epoch(requests, found).where(F.col("routes").isNotNull())
               .groupBy("client_id", first["instruction_id"].alias("instruction_id"), first["method_u"].alias("route_method"),
                        first["path"].alias("route_path")).agg(F.count("*").alias("decided")))
    counts = matched_requests(requests, found.versions).join(decided, keys, "left")
    return (routes.join(counts, keys, "left")
            .select(*keys, F.coalesce("matched", F.lit(0)).cast("bigint").alias("matched"),
                    F.coalesce("decided", F.lit(0)).cast("bigint").alias("decided")))


def response_apply_phase(spark: SparkSession, base_dir: str) -> DataFrame:
    """Response phase alone (breaker ignored): headers and bodies of unblocked responses."""
    applied = replay_frame(spark, base_dir, with_breaker=False).where(F.col("outcome") == "applied")
    return applied.select("request_id", F.col("out_headers").alias("headers"), F.col("out_body").alias("body"))


def response_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merged injected headers set over the request headers, names compared ignoring case."""
    applied = judged_frame(spark, base_dir, with_breaker=False, also=("headers",)).where(F.col("outcome") == "applied")
    return applied.select("request_id", response_headers_of().alias("headers"))


def primary_instruction_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Instruction type recorded for requests that had rules in force and were not blocked."""
    applied = judged_frame(spark, base_dir, with_breaker=False).where(F.col("outcome") == "applied")
    return applied.select("request_id", F.col("primary_type").alias("type"))


# Reference SQL (DuckDB dialect) of the content-type gate.
CONTENT_TYPE_GATE_SQL = """
SELECT request_id, content_type, coalesce(strpos(content_type, 'application/json') > 0, false) AS maskable
FROM requests
"""


def content_type_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each response's content type asks for JSON masking (exact, case-sensitive)."""
    req = read_table(spark, base_dir, "requests")
    return req.select("request_id", "content_type", maskable(F.col("content_type")).alias("maskable"))


def telemetry_route(path: Column) -> Column:
    """Route label: path without query string, outer slashes trimmed, '/' when empty."""
    no_query = F.regexp_replace(path, "\\?.*$", "")
    trimmed = F.regexp_replace(no_query, "^/+|/+$", "")
    return F.when(trimmed == "", F.lit("/")).otherwise(trimmed)


def telemetry_type() -> Column:
    """Instruction type that the telemetry of a replayed row names."""
    return F.when(F.col("outcome") == "blocked", F.lit("route_block")).otherwise(F.col("primary_type"))


def telemetry_of(d: DataFrame) -> DataFrame:
    return (d.where(F.col("telemetry"))
            .select("request_id", telemetry_route(F.col("path")).alias("route"),
                    F.upper("method").alias("method"),
                    telemetry_type().alias("instruction_type"),
                    F.round("latency_ms", 3).alias("latency_ms"),
                    F.col("ts").alias("applied_at")))


def telemetry_rows(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """One telemetry row per blocked or applied request, appended to the telemetry table.

    The table is ``{output_dir}/telemetry`` (a new folder per run when not
    given); the rows of this run are returned.
    """
    rows = stage(telemetry_of(judged_frame(spark, base_dir)), "telemetry")
    rows.write.mode("append").parquet(f"{output_root(spark, 'telemetry', output_dir)}/telemetry")
    return rows


def failures_of(d: DataFrame) -> DataFrame:
    return (d.where(F.col("mask_failed"))
            .select("request_id", "client_id", "ts", F.lit("body could not be re-encoded").alias("reason"),
                    F.col("body").alias("unmasked_body")))


def fail_open_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applied responses whose body could not be masked and went out unmasked."""
    return failures_of(replay_frame(spark, base_dir))


def blocked_route_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replayed requests per client, route and outcome, with first and last time."""
    d = judged_frame(spark, base_dir)
    return (d.groupBy("client_id", telemetry_route(F.col("path")).alias("route"), "outcome")
            .agg(F.count(F.lit(1)).alias("requests"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


def mask_hits_by_rule(spark: SparkSession, base_dir: str) -> DataFrame:
    """Values masked per rule, client and UTC day during the replay."""
    d = replay_frame(spark, base_dir).where(F.col("_m.masked"))
    hits = d.select("client_id", utc_day("ts").alias("day"), "rules", F.explode("_m.hits").alias("_rank"))
    hits = hits.select("client_id", "day", F.get(F.col("rules"), F.col("_rank")).alias("r"))
    return (hits.groupBy("client_id", "day", F.col("r.instruction_id").alias("instruction_id"),
                         F.col("r.rule_id").alias("rule_id"))
            .agg(F.count(F.lit(1)).alias("hits")))
