"""Verification of signed message units.

Five checks run in a fixed order and the first failure names the reason:

1. ``version``   major protocol version must be 1
2. ``stale``     issue time within 300 s of receipt (both directions, inclusive)
3. ``client``    a connection of the client must be in force at receipt
4. ``replay``    the (client, nonce) pair must not have an accepted use in the
                 preceding 300 s; the window is fixed by the accepted use and
                 rejected uses do not extend it
5. ``signature`` HMAC-SHA256 of the canonical string with the connection token

Only units passing checks 1-3 take part in nonce bookkeeping, and a unit that
then fails its signature has still used its nonce.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from maskspark.functions import signing
from maskspark.functions.timecols import epoch_seconds
from maskspark.session import stage

FRESHNESS_SECONDS = 300
NONCE_TTL_SECONDS = 300
# Uses of a nonce are scanned in slices of this length.
NONCE_SLICE_SECONDS = 6 * 3600
SUPPORTED_MAJOR = 1
REASONS = ("version", "stale", "client", "replay", "signature")


def protocol_major(version) -> F.Column:
    """Integer before the first '.', read with leading space, sign and digits."""
    from maskspark.sources.envelopes import php_int
    return php_int(version)


def with_protocol_check(units: DataFrame) -> DataFrame:
    return (units.withColumn("major", protocol_major(F.col("protocol_version")))
            .withColumn("version_ok", F.col("major") == SUPPORTED_MAJOR))


def with_freshness_check(units: DataFrame) -> DataFrame:
    now = epoch_seconds("received_at")
    skew = F.try_subtract(now, F.col("issued_at"))
    return (units.withColumn("skew_seconds", skew)
            .withColumn("fresh_ok", F.coalesce(
                (skew <= FRESHNESS_SECONDS) & (skew >= -FRESHNESS_SECONDS), F.lit(False))))


def connection_intervals(connections: DataFrame) -> DataFrame:
    """Validity interval of every connection row per client.

    A row is in force from its ``created_at`` until the next newer row of the
    same client.  Identical repeated rows count once; rows with equal
    ``created_at`` keep the greatest token.
    """
    from pyspark.sql import Window
    rows = (connections.groupBy("client_id", "created_at").agg(F.max("token").alias("token")))
    w = Window.partitionBy("client_id").orderBy("created_at")
    return rows.withColumn("valid_until", F.lead("created_at").over(w))


def with_client_check(units: DataFrame, connections: DataFrame, at: str = "received_at") -> DataFrame:
    """Add token, token_created_at and client_ok from the connection in force at ``at``."""
    iv = connection_intervals(connections).select(
        F.col("client_id").alias("_c_client"), F.col("created_at").alias("token_created_at"),
        "token", F.col("valid_until").alias("_c_until"))
    cond = ((units["client_id"] == iv["_c_client"]) & (iv["token_created_at"] <= units[at])
            & (iv["_c_until"].isNull() | (units[at] < iv["_c_until"])))
    return (units.join(iv, cond, "left")
            .withColumn("client_ok", F.col("_c_client").isNotNull())
            .drop("_c_client", "_c_until"))


@pandas_udf(T.ArrayType(T.IntegerType()))
def _waits_after(slices: pd.Series) -> pd.Series:
    """How long a nonce stays used after a slice, for each time it may still be used at the slice's start.

    Item ``w`` is the number of seconds into the next slice for which uses are
    rejected when those in the first ``w`` seconds of this one are.
    """
    def waits(seconds: np.ndarray) -> list[int]:
        seconds = np.asarray(seconds)
        following = np.searchsorted(seconds, seconds + NONCE_TTL_SECONDS)
        left = np.zeros(len(seconds) + 1, dtype=int)
        for i in range(len(seconds) - 1, -1, -1):
            left[i] = left[following[i]] if following[i] < len(seconds) else max(
                0, seconds[i] + NONCE_TTL_SECONDS - NONCE_SLICE_SECONDS)
        return left[np.searchsorted(seconds, np.arange(NONCE_TTL_SECONDS))].tolist()

    return slices.map(waits)


def _carried_waits(slices: DataFrame) -> DataFrame:
    """Seconds at the start of a slice for which its nonce is still used up by an earlier slice."""
    late = slices.where(F.element_at("uses", -1)["second"] >= NONCE_SLICE_SECONDS - NONCE_TTL_SECONDS)
    late = late.select("client_id", "nonce", "_slice", _waits_after(F.col("uses.second")).alias("waits"))
    return (late.groupBy("client_id", "nonce").agg(F.array_sort(F.collect_list(F.struct("_slice", "waits"))).alias("_s"))
            .select("client_id", "nonce", F.explode(F.expr("""
                aggregate(_s, cast(array() as array<struct<_slice:bigint,wait:int>>), (done, s) -> array_append(done,
                    named_struct('_slice', s._slice + 1, 'wait', s.waits[
                        coalesce(if(get(done, size(done) - 1)._slice = s._slice, get(done, size(done) - 1).wait, 0), 0)])))
                """)).alias("_w"))
            .select("client_id", "nonce", "_w._slice", "_w.wait"))


def nonce_decisions(units: DataFrame) -> DataFrame:
    """Greedy fixed-window replay decision per (client_id, nonce).

    Input rows: delivery_id, pos, client_id, nonce, received_at.  Output adds
    ``nonce_accepted``.  Uses of one pair are ordered by (received_at,
    delivery_id, pos) and compared in whole seconds, so only the first use in
    each second can be accepted.  These are scanned in slices of fixed
    length, many at a time even for one nonce that never rests.  All that a
    slice needs of the earlier ones is how many of its first seconds fall
    into the window of their last accepted use; that number follows from one
    short table for each slice with uses near its end.
    """
    units = stage(units)
    second = epoch_seconds("received_at")
    first = (units.select("client_id", "nonce", F.floor(second / F.lit(NONCE_SLICE_SECONDS)).alias("_slice"),
                          F.pmod(second, F.lit(NONCE_SLICE_SECONDS)).cast("int").alias("second"),
                          F.struct(F.unix_micros("received_at").alias("us"), "delivery_id", "pos").alias("use"))
             .groupBy("client_id", "nonce", "_slice", "second").agg(F.min("use").alias("use")))
    slices = first.groupBy("client_id", "nonce", "_slice").agg(
        F.array_sort(F.collect_list(F.struct("second", "use.delivery_id", "use.pos"))).alias("uses"))
    accepted = (slices.join(_carried_waits(slices), ["client_id", "nonce", "_slice"], "left")
                .withColumn("_free", F.coalesce("wait", F.lit(0)))
                .select(F.explode(F.expr(f"""
                    aggregate(uses,
                              named_struct('free', _free, 'taken', cast(array() as array<struct<delivery_id:bigint,pos:int>>)),
                              (acc, u) -> if(u.second < acc.free, acc, named_struct(
                                  'free', u.second + {NONCE_TTL_SECONDS},
                                  'taken', array_append(acc.taken, named_struct('delivery_id', u.delivery_id, 'pos', u.pos)))),
                              acc -> acc.taken)""")).alias("_u"))
                .select("_u.*", F.lit(True).alias("_taken")))
    return (units.join(accepted, ["delivery_id", "pos"], "left")
            .select(*units.columns, F.col("_taken").isNotNull().alias("nonce_accepted")))


def with_signature(units: DataFrame) -> DataFrame:
    """Add payload_json, payload_b64, canonical, expected and signature_ok."""
    out = (units.withColumn("payload_json", signing.canonical_payload_json(F.col("payload")))
           .withColumn("payload_b64", signing.base64url(F.col("payload_json")))
           .withColumn("canonical", signing.canonical_string(
               "protocol_version", "message_id", "message_type", "client_id", "issued_at", "nonce",
               "payload_b64")))
    expected = F.when(F.col("token").isNotNull(), signing.hmac_sha256_hex(F.col("token"), F.col("canonical")))
    return (out.withColumn("expected", expected)
            .withColumn("signature_ok", F.coalesce(F.col("expected") == F.lower(F.col("hmac_sha256")), F.lit(False))))


def verdicts(decoded: DataFrame, connections: DataFrame) -> DataFrame:
    """Run the five checks over decoded, non-malformed units.

    Adds every check column plus ``verdict`` ('accepted'/'rejected') and
    ``reason`` (first failing check, null when accepted).
    """
    u = with_freshness_check(with_protocol_check(decoded))
    u = with_client_check(u, connections)
    pre = u.where(F.col("version_ok") & F.col("fresh_ok") & F.col("client_ok"))
    rest = u.where(~(F.col("version_ok") & F.col("fresh_ok") & F.col("client_ok")))
    pre = nonce_decisions(pre)
    pre = with_signature(pre)
    rest = rest.withColumn("nonce_accepted", F.lit(None).cast("boolean"))
    for c in ("payload_json", "payload_b64", "canonical", "expected"):
        rest = rest.withColumn(c, F.lit(None).cast("string"))
    rest = rest.withColumn("signature_ok", F.lit(None).cast("boolean"))
    allu = pre.unionByName(rest)
    reason = (F.when(~F.col("version_ok"), F.lit("version"))
              .when(~F.col("fresh_ok"), F.lit("stale"))
              .when(~F.col("client_ok"), F.lit("client"))
              .when(~F.col("nonce_accepted"), F.lit("replay"))
              .when(~F.col("signature_ok"), F.lit("signature")))
    return (allu.withColumn("reason", reason)
            .withColumn("verdict", F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))))


def route_of(message_type) -> F.Column:
    """Destination of an accepted unit by its exact message type."""
    mt = F.col(message_type) if isinstance(message_type, str) else message_type
    return (F.when(mt == "runtime_instruction", F.lit("instruction"))
            .when(mt == "extraction_request", F.lit("extraction"))
            .otherwise(F.lit("unknown_type")))
