"""Reports on personal data that left unmasked, on what masking changes, and on gaps in protection.

They judge logged requests and stored profiles by the rules in force at each
row's own time, which are resolved once per distinct set of instructions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from maskspark.functions import masks
from maskspark.functions.jsonfields import addresses_udf, change_counts_udf, field_counts_udf
from maskspark.functions.jsonmask import mask_json_udf
from maskspark.functions.timecols import SECONDS_PER_DAY, epoch_seconds, utc_day
from maskspark.operators import breaker, masking
from maskspark.operators import rules as rl
from maskspark.operators.in_force import with_rules_in_force
from maskspark.operators.intervals import point_in_interval_join
from maskspark.plans.ingest_jobs import accepted_instructions
from maskspark.plans.masking_jobs import PROFILE_JSON, PROFILE_KEEP
from maskspark.plans.replay_jobs import decide, maskable, replay_epochs, replay_frame, telemetry_route
from maskspark.session import stage
from maskspark.sources.tables import read_table


def comparable_address(address: Column) -> Column:
    """An e-mail address in lower case without ASCII white space around it."""
    return F.lower(F.regexp_replace(address, r"^[ \t-\r]+|[ \t-\r]+$", ""))


def people_in(sent: DataFrame, profiles: DataFrame) -> DataFrame:
    """People whose e-mail address stands in a body: client_id, profile_id, requests, first_ts, last_ts.

    ``sent`` has request_id, client_id, ts and body.  People with the same
    addresses share one count, so a request is never repeated for each of them.
    """
    hits = (sent.select("client_id", "request_id", "ts", F.explode(addresses_udf("body")).alias("address"))
            .withColumn("address", comparable_address(F.col("address"))))
    people = (profiles.where(F.contains("email", F.lit("@")))
              .groupBy("client_id", "profile_id").agg(F.sort_array(F.collect_set(comparable_address(F.col("email")))).alias("addresses")))
    people = stage(people, "people")
    wanted = people.select("client_id", "addresses").distinct().withColumn("address", F.explode("addresses"))
    # Copies of a request, and requests that name several addresses of one person, count once.
    per_request = (hits.join(wanted, ["client_id", "address"]).groupBy("client_id", "addresses", "request_id")
                   .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))
    counts = per_request.groupBy("client_id", "addresses").agg(
        F.count("*").alias("requests"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
    return people.join(counts, ["client_id", "addresses"]).select("client_id", "profile_id", "requests", "first_ts", "last_ts")


def exposed_people(spark: SparkSession, base_dir: str) -> DataFrame:
    """People whose e-mail address left in a response body unmasked, so that they can be notified."""
    sent = replay_frame(spark, base_dir).where(F.col("outcome") != "blocked")
    return people_in(sent.select("request_id", "client_id", "ts", F.col("out_body").alias("body")), read_table(spark, base_dir, "profiles"))


def endpoint_label(path: Column) -> Column:
    """The route of a path with ``{id}`` for each segment made only of digits."""
    return F.regexp_replace(telemetry_route(path), r"(?<![^/])[0-9]+(?![^/])", "{id}")


def endpoint_data_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fields that each endpoint sends out, and how many of their values leave masked."""
    windows = stage(breaker.open_windows(read_table(spark, base_dir, "breaker_events"), with_resets=True))
    requests = read_table(spark, base_dir, "requests").dropDuplicates(["request_id"])
    sent = decide(requests, replay_epochs(read_table(spark, base_dir, "instruction_store"), requests), windows).where(F.col("outcome") != "blocked")
    rules = F.when((F.col("outcome") == "applied") & maskable(F.col("content_type")), F.col("rules_json"))
    fields = sent.select("client_id", F.upper("method").alias("method"), endpoint_label(F.col("path")).alias("endpoint"),
                         F.explode(field_counts_udf("body", rules)).alias("f"))
    return (fields.groupBy("client_id", "method", "endpoint", "f.field")
            .agg(F.sum("f.sent").alias("sent"), F.sum("f.masked").alias("masked")))


def _leaf_texts(value: Column, dt: T.DataType) -> Column:
    """Texts of all scalars in a typed value, nulls included, so that a masked copy has each at the same place."""
    if isinstance(dt, T.StructType):
        parts = F.array(*[_leaf_texts(value[f.name], f.dataType) for f in dt.fields])
    elif isinstance(dt, T.ArrayType):
        parts = F.transform(value, lambda x: _leaf_texts(x, dt.elementType))
    elif isinstance(dt, T.MapType):
        parts = F.transform(F.map_values(value), lambda x: _leaf_texts(x, dt.valueType))
    else:
        return F.array(masks.php_text(value, dt))
    return F.coalesce(F.flatten(parts), F.array().cast("array<string>"))


def changed_values(rows: DataFrame, store: DataFrame, time_col: str, keep: tuple[str, ...], json_columns: tuple[str, ...]) -> DataFrame:
    """Values that masking changes per client, UTC day and column: client_id, day, column_name, n_values, n_changed.

    Each row is masked by the rules in force at its own ``time_col``.  Columns in
    ``keep`` are left out.  Sums are formed per column before any row is shuffled.
    """
    found = replay_epochs(store, rows.select("client_id", F.col(time_col).alias("ts")))
    # Names of columns and fields, map keys and list indexes are the keys of the row written as JSON.
    typed = F.to_json(F.struct(*[c for c in rows.columns if c not in json_columns]))
    joined = with_rules_in_force(rows.withColumn("_typed", typed), found.versions, epoch_seconds(time_col), ["_typed", *json_columns])
    joined, static = masking.with_static_matches(joined.withColumn("rules_json", F.when(F.col("rules").isNotNull(), rl.rules_json(F.col("rules")))),
                                                 masking.static_keys(rows.schema))
    masker = masking.DocumentMasker("rules", static)
    fields = [f for f in rows.schema.fields if f.name not in keep]
    both = {}
    for n, f in enumerate(fields):
        value = F.col(f.name)
        if f.name in json_columns:
            both[f"_c{n}"] = change_counts_udf(value, F.col("rules_json"))
            continue
        masked = masker.value(value, f.dataType, F.col(static[f.name]), 1)
        pairs = F.arrays_zip(_leaf_texts(value, f.dataType).alias("old"), _leaf_texts(masked, masking._output_type(f.dataType)).alias("new"))
        pairs = F.filter(pairs, lambda p: p["old"].isNotNull())
        both[f"_c{n}"] = F.aggregate(pairs, F.struct(F.lit(0).cast("bigint").alias("n_values"), F.lit(0).cast("bigint").alias("n_changed")),
                                     lambda acc, p: F.struct((acc["n_values"] + 1).alias("n_values"), (
                                         acc["n_changed"] + F.when(p["old"].eqNullSafe(p["new"]), 0).otherwise(1)).alias("n_changed")))
    counted = joined.select("client_id", utc_day(time_col).alias("day"), *[c.alias(name) for name, c in both.items()])
    sums = counted.groupBy("client_id", "day").agg(*[
        F.struct(F.lit(f.name).alias("column_name"), F.sum(f"{name}.n_values").alias("n_values"), F.sum(f"{name}.n_changed").alias("n_changed")).alias(name)
        for name, f in zip(both, fields)])
    return sums.select("client_id", "day", F.explode(F.array(*both)).alias("c")).select("client_id", "day", "c.*").where(F.col("n_values") > 0)


def masked_profile_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile values that the rules of their time change, per client, day and column, to track coverage over time."""
    return changed_values(read_table(spark, base_dir, "profiles"), read_table(spark, base_dir, "instruction_store"), "updated_at",
                          PROFILE_KEEP, PROFILE_JSON)


def bypass_impact(requests: DataFrame, store: DataFrame, windows: DataFrame) -> DataFrame:
    """For each open window of a breaker, what its requests would have met had it been closed.

    Only requests within a window are judged.
    """
    windows = stage(windows.select("client_id", "window_start", "window_end"), "windows")
    bounds = windows.select("client_id", "window_start", F.unix_micros("window_start").alias("_ws"), F.unix_micros("window_end").alias("_we"))
    inside = point_in_interval_join(requests.dropDuplicates(["request_id"]).withColumn("_us", F.unix_micros("ts")), bounds, ["client_id"],
                                    "_us", "_ws", "_we", breaker.BUCKET_MICROS, how="inner")
    inside = stage(inside.drop("_us", "_ws", "_we"), "bypassed")
    values = F.when(F.col("outcome") == "applied", F.coalesce(F.size("_m.hits"), F.lit(0))).otherwise(0)
    judged = decide(inside, replay_epochs(store, inside), None).select("client_id", "window_start", "outcome", values.alias("values"))
    counts = judged.groupBy("client_id", "window_start").agg(
        F.count("*").alias("bypassed"), F.count_if(F.col("outcome") == "blocked").alias("would_block"),
        F.count_if(F.col("values") > 0).alias("would_mask"), F.sum("values").alias("exposed_values"))
    return windows.join(counts, ["client_id", "window_start"], "left").fillna(0).select(
        "client_id", "window_start", "window_end", "bypassed", "would_block", "would_mask", "exposed_values")


def breaker_bypass_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests that slipped through each breaker opening, and what would have been blocked or masked."""
    return bypass_impact(read_table(spark, base_dir, "requests"), read_table(spark, base_dir, "instruction_store"),
                         breaker.open_windows(read_table(spark, base_dir, "breaker_events"), with_resets=True))


def late_exposure(accepted: DataFrame, requests: DataFrame) -> DataFrame:
    """Instructions that arrived after they took effect, and the requests served in between.

    ``accepted`` holds accepted messages with their decoded ``inst``; the first
    arrival of an instruction counts.  Each exposed request is judged by that
    instruction alone.
    """
    keys = ["client_id", "late_id"]
    first = (accepted.groupBy("client_id", F.col("inst.instruction_id").alias("late_id"))
             .agg(F.min_by(F.struct("received_at", "inst"), F.struct("received_at", "delivery_id", "pos")).alias("k"))
             .select(*keys, epoch_seconds("k.received_at").alias("received"), "k.inst"))
    late = stage(first.where((F.col("inst.effective_at") < F.col("received")) & (F.col("inst.effective_at") <= F.col("inst.expires_at"))), "late")
    members = late.select(*keys, F.col("late_id").alias("instruction_id"), "inst")
    rules = rl.resolve(members, keys).select(*keys, rl.rules_json(F.col("rules")).alias("rules_json"))
    judged_by = late.join(rules, keys, "left").join(rl.route_list(members, keys), keys, "left")

    requests = requests.dropDuplicates(["request_id"]).select(
        "client_id", epoch_seconds("ts").alias("_t"), "method", "path", F.when(maskable(F.col("content_type")), F.col("body")).alias("body"))
    # Gaps are cut to the time of the log, so that one from the beginning of time is no longer than the log.
    span = requests.agg(F.min("_t").alias("lo"), F.max("_t").alias("hi")).first()
    lo, hi = (F.lit(s).cast("bigint") for s in (span.lo, span.hi))
    gaps = judged_by.select(*keys, "rules_json", "routes", F.greatest("inst.effective_at", lo).alias("_from"),
                            F.least(F.col("received"), F.least("inst.expires_at", hi) + 1).alias("_until")).where(F.col("_from") < F.col("_until"))
    exposed = point_in_interval_join(requests, gaps, ["client_id"], "_t", "_from", "_until", SECONDS_PER_DAY, how="inner")
    exposed = exposed.withColumn("blocked", rl.first_route(F.col("routes"), F.col("method"), F.col("path")).isNotNull())
    open_body = ~F.col("blocked") & F.col("rules_json").isNotNull()
    hits = mask_json_udf(F.when(open_body, F.col("body")), F.when(open_body, F.col("rules_json")))["hits"]
    counts = exposed.select(*keys, "blocked", (F.size(hits) > 0).alias("masked")).groupBy(*keys).agg(
        F.count("*").alias("exposed"), F.count_if("blocked").alias("would_block"), F.count_if("masked").alias("would_mask"))
    return (late.select(*keys, F.try_subtract("received", "inst.effective_at").alias("delay_seconds")).join(counts, keys, "left")
            .select("client_id", F.col("late_id").alias("instruction_id"), "delay_seconds",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("exposed", "would_block", "would_mask")]))


def late_instruction_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests served after an instruction took effect but before it arrived, and what it would have blocked or masked."""
    return late_exposure(accepted_instructions(spark, base_dir), read_table(spark, base_dir, "requests"))
