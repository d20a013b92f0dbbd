"""Symbol extraction: accepted extraction requests against the source-file table.

Each accepted ``extraction_request`` message names targets (file path,
symbol name, symbol kind).  A target path is resolved against the client's
source root (``.`` and empty segments dropped, ``..`` removing the segment
before it; a ``..`` at the top escapes the root); it must then name a file of
the client.  The file is scanned once for declarations and the first
declaration of the requested kind and name is the result.  Results are
packed per request in target order; targets and requests without results
go to a reject table with their reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskspark.functions.symbols import declarations_udf
from maskspark.plans.ingest_jobs import ingest_units
from maskspark.sources.envelopes import STRICT_JSON, json_object_map
from maskspark.session import output_root, stage
from maskspark.sources.tables import read_table

SUPPORTED_KINDS = ("class", "method", "function")
RESULT_FIELDS = ["file_path", "start_line", "end_line", "source_code", "symbol_name", "symbol_type", "doc_block"]


def accepted_extraction_units(spark: SparkSession, base_dir: str) -> DataFrame:
    return accepted_extraction_of(ingest_units(spark, base_dir))


def accepted_extraction_of(units: DataFrame) -> DataFrame:
    """Accepted extraction-request units: delivery_id, pos, client_id, extraction_id, extraction_type, targets."""
    units = units.where(F.col("routed_to") == "extraction")
    m = json_object_map("payload")
    return units.select(
        "delivery_id", "pos", "client_id", "received_at",
        F.coalesce(F.try_element_at(m, F.lit("extraction_id")), F.lit("")).alias("extraction_id"),
        F.coalesce(F.try_element_at(m, F.lit("extraction_type")), F.lit("generic")).alias("extraction_type"),
        F.try_element_at(m, F.lit("targets")).alias("_targets"))


def expand_targets(requests: DataFrame) -> DataFrame:
    """One row per target with defaults (file_path and symbol_name '', symbol_type 'method')."""
    items = F.from_json("_targets", "array<string>", STRICT_JSON)
    t = requests.select("delivery_id", "pos", "client_id", "extraction_id", "extraction_type",
                        F.posexplode(F.coalesce(items, F.array().cast("array<string>"))).alias("target_pos", "_t"))
    m = json_object_map("_t")
    return t.select("delivery_id", "pos", F.col("target_pos").cast("int").alias("target_pos"), "client_id",
                    "extraction_id", "extraction_type",
                    F.coalesce(F.try_element_at(m, F.lit("file_path")), F.lit("")).alias("file_path"),
                    F.coalesce(F.try_element_at(m, F.lit("symbol_name")), F.lit("")).alias("symbol_name"),
                    F.coalesce(F.try_element_at(m, F.lit("symbol_type")), F.lit("method")).alias("symbol_type"))


def extraction_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    return expand_targets(accepted_extraction_units(spark, base_dir))


def resolve_path(path) -> F.Column:
    """struct(resolved, escaped): lexical folding of '.', '..' and empty segments."""
    segs = F.split(path, "/")
    init = F.struct(F.array().cast("array<string>").alias("segs"), F.lit(False).alias("escaped"))

    def step(acc, s):
        up = s == ".."
        skip = (s == "") | (s == ".")
        n = F.size(acc["segs"])
        popped = F.when(n > 0, F.slice(acc["segs"], 1, n - 1)).otherwise(acc["segs"])
        segs = F.when(skip, acc["segs"]).when(up, popped).otherwise(F.concat(acc["segs"], F.array(s)))
        escaped = acc["escaped"] | (up & (n == 0))
        return F.struct(segs.alias("segs"), escaped.alias("escaped"))

    folded = F.aggregate(segs, init, step)
    return F.struct(F.array_join(folded["segs"], "/").alias("resolved"), folded["escaped"].alias("escaped"))


def guard(targets: DataFrame, files: DataFrame) -> DataFrame:
    """Add resolved, ok and reason ('escape', 'missing' or null) to target rows."""
    t = targets.withColumn("_r", resolve_path(F.col("file_path")))
    t = t.withColumn("resolved", F.col("_r.resolved")).withColumn("_escaped", F.col("_r.escaped")).drop("_r")
    present = files.select("client_id", F.col("path").alias("resolved")).distinct().withColumn("_present", F.lit(True))
    t = t.join(present, ["client_id", "resolved"], "left")
    reason = (F.when(F.col("_escaped"), F.lit("escape"))
              .when(F.col("_present").isNull(), F.lit("missing")))
    return (t.withColumn("reason", reason).withColumn("ok", F.col("reason").isNull())
            .drop("_escaped", "_present"))


def path_guard(spark: SparkSession, base_dir: str) -> DataFrame:
    g = guard(extraction_targets(spark, base_dir), read_table(spark, base_dir, "source_files"))
    return g.select("delivery_id", "pos", "target_pos", "resolved", "ok", "reason")


def locate(guarded: DataFrame, files: DataFrame) -> DataFrame:
    """Rows of guarded targets whose symbol was found, with span, doc block and text.

    Each targeted file is scanned once, however many targets name it; of a
    path stored several times the newest text counts.
    """
    ok = guarded.where(F.col("ok") & F.col("symbol_type").isin(*SUPPORTED_KINDS))
    wanted = ok.select("client_id", "resolved").distinct()
    scanned = (files.withColumnRenamed("path", "resolved")
               .join(wanted, ["client_id", "resolved"], "left_semi")
               .groupBy("client_id", "resolved")
               .agg(F.max_by("text", F.struct("modified_at", "file_id")).alias("text"))
               .select("client_id", "resolved", declarations_udf(F.col("text")).alias("decls")))
    hit = ok.join(scanned, ["client_id", "resolved"])
    first = F.get(F.filter("decls", lambda d: (d["kind"] == F.col("symbol_type")) & (d["name"] == F.col("symbol_name"))), 0)
    hit = hit.withColumn("_d", first).where(F.col("_d").isNotNull())
    return hit.select("delivery_id", "pos", "target_pos", "client_id", "extraction_id", "file_path", "symbol_name",
                      "symbol_type", F.col("_d.start_line").alias("start_line"),
                      F.col("_d.end_line").alias("end_line"), F.col("_d.doc_block").alias("doc_block"),
                      F.col("_d.source_code").alias("source_code"))


def pipeline_of(requests: DataFrame, files: DataFrame):
    """(requests, guarded targets, found symbols), each staged once."""
    requests = stage(requests)
    guarded = stage(guard(expand_targets(requests), files))
    found = stage(locate(guarded, files))
    return requests, guarded, found


def _pipeline(spark: SparkSession, base_dir: str):
    return pipeline_of(accepted_extraction_units(spark, base_dir), read_table(spark, base_dir, "source_files"))


def symbol_locate(spark: SparkSession, base_dir: str) -> DataFrame:
    _, _, found = _pipeline(spark, base_dir)
    return found.select("delivery_id", "pos", "target_pos", "file_path", "symbol_name", "symbol_type",
                        "start_line", "end_line", "doc_block", "source_code")


def pack_results(requests: DataFrame, found: DataFrame) -> DataFrame:
    """One row per request with results packed in target order (requests without results kept, empty)."""
    packed = (found.groupBy("delivery_id", "pos")
              .agg(F.array_sort(F.collect_list(F.struct("target_pos", *RESULT_FIELDS))).alias("_res")))
    results = F.transform(F.coalesce("_res", F.array().cast(packed.schema["_res"].dataType)),
                          lambda r: F.struct(*[r[f].alias(f) for f in RESULT_FIELDS]))
    return (requests.join(packed, ["delivery_id", "pos"], "left")
            .withColumn("results", results)
            .withColumn("result_count", F.size("results").cast("int")))


def extraction_job(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Requests that yielded results, with results in target order.

    Appends the extraction log (status per request) and the rejected targets
    with their reason below ``output_dir`` (a new folder per run when not
    given).
    """
    requests, guarded, found = _pipeline(spark, base_dir)
    packed = stage(pack_results(requests, found), "packed")
    out = output_root(spark, "extraction", output_dir)
    log_of(packed).write.mode("append").parquet(f"{out}/log")
    rejects_of(requests, guarded, found).write.mode("append").parquet(f"{out}/rejects")
    return (packed.where(F.col("result_count") > 0)
            .select("delivery_id", "pos", "extraction_id", "client_id", "result_count", "results"))


def log_of(packed: DataFrame) -> DataFrame:
    complete = F.col("result_count") > 0
    return packed.select("delivery_id", "pos", "extraction_id", "extraction_type",
                         F.when(complete, F.lit("complete")).otherwise(F.lit("failed")).alias("status"),
                         "result_count",
                         F.when(complete, F.lit(None).cast("string")).otherwise(F.lit("no results extracted"))
                         .alias("error_message"))


def extraction_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status and result count per accepted extraction request."""
    requests, _, found = _pipeline(spark, base_dir)
    return log_of(pack_results(requests, found))


def rejects_of(requests: DataFrame, guarded: DataFrame, found: DataFrame) -> DataFrame:
    missed = (guarded.join(found.select("delivery_id", "pos", "target_pos"), ["delivery_id", "pos", "target_pos"],
                           "left_anti")
              .select("delivery_id", "pos", "target_pos", "extraction_id",
                      F.coalesce(F.col("reason"), F.lit("not_found")).alias("reason")))
    empty = (pack_results(requests, found).where(F.col("result_count") == 0)
             .select("delivery_id", "pos", F.lit(None).cast("int").alias("target_pos"), "extraction_id",
                     F.lit("no_results").alias("reason")))
    return missed.unionByName(empty)


def extraction_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Skipped targets and requests without results, with their reason."""
    requests, guarded, found = _pipeline(spark, base_dir)
    return rejects_of(requests, guarded, found)


def write_extraction(spark: SparkSession, base_dir: str, log_path: str, rejects_path: str) -> None:
    """Persist the extraction log and the reject table (both appended)."""
    requests, guarded, found = _pipeline(spark, base_dir)
    log_of(pack_results(requests, found)).write.mode("append").parquet(log_path)
    rejects_of(requests, guarded, found).write.mode("append").parquet(rejects_path)


def symbol_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every class, method and function of the source files, to choose and check extraction targets by."""
    files = read_table(spark, base_dir, "source_files")
    listed = files.select("file_id", "client_id", "path", F.posexplode(declarations_udf(F.col("text"))).alias("pos", "d"))
    return listed.select("file_id", F.col("pos").cast("int").alias("pos"), "client_id", "path",
                         F.col("d.kind").alias("symbol_type"), F.col("d.name").alias("symbol_name"),
                         F.col("d.parent").alias("parent"), F.col("d.start_line").alias("start_line"),
                         F.col("d.end_line").alias("end_line"))
