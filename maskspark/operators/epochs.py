"""Rule epochs: intervals of time over which a client's active instruction set is fixed.

Instructions are in force over closed ranges of whole seconds.  Cutting each
client's time line at every range start and every range end + 1 yields
intervals over which the set of instructions in force cannot change.

The sweep along these cuts carries a fingerprint of the set: the sum of the
hashes of its instructions, to which a start adds and from which an end takes.
A set that comes back, such as the standing rules between many short-lived
ones, has the same fingerprint each time.  Its rules are resolved once
(ordering, first match lists, header merge), however many epochs it spans, and
each row of a request log joins one epoch and through it one resolved set.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maskspark.functions.timecols import SECONDS_PER_DAY
from maskspark.operators import rules as rl
from maskspark.operators.intervals import bucket_of, explode_buckets, point_in_interval_join
from maskspark.operators.sequence import with_neighbors, with_running_sums

SET_KEYS = ["client_id", "set_id"]
# Ends beyond this second are cut to it, so that the second after an end can still be written.
LAST_SECOND = 2 ** 63 - 2
# Totals that the sweep carries: instructions in force, those with mask rules, and both halves of the fingerprint.
_TOTALS = {"_n": "n_active", "_masks": "_with_masks", "_low": "_set_low", "_high": "_set_high"}


class RuleEpochs(NamedTuple):
    """What is in force when: versions of instructions, and the epochs and sets they make up.

    Epochs and sets are computed only when they are read; together, the sets can
    be much larger than the versions.
    """

    versions: DataFrame
    epochs: DataFrame
    sets: DataFrame


def rule_epochs(intervals: DataFrame) -> DataFrame:
    """Epochs in which at least one instruction is in force.

    ``intervals``: client_id, instruction_id, mark, lo, hi (inclusive seconds), inst; equal
    marks mean equal instructions.  Output: client_id, epoch_start, epoch_end
    (exclusive), n_active, has_mask_rules, set_id.  The work does not depend on
    how long an instruction is valid.
    """
    # Halves of the hash stay far from overflow when they are added up.
    change = {"_n": F.lit(1), "_masks": (F.size("inst.mask_rules") > 0).cast("long"),
              "_low": F.col("mark").bitwiseAND(0xFFFFFFFF), "_high": F.shiftrightunsigned("mark", 32)}
    starts = intervals.select("client_id", F.col("lo").alias("b"), *[c.cast("long").alias(name) for name, c in change.items()])
    ends = intervals.select("client_id", (F.least("hi", F.lit(LAST_SECOND)) + 1).alias("b"),
                            *[(-c.cast("long")).alias(name) for name, c in change.items()])
    cuts = (starts.unionByName(ends).groupBy("client_id", "b").agg(*[F.sum(name).alias(name) for name in change])
            .withColumn("_bucket", F.floor(F.col("b") / F.lit(float(SECONDS_PER_DAY))).cast("long")))
    epochs = with_neighbors(cuts, ["client_id"], "_bucket", ["b"], ["b"])
    epochs = with_running_sums(epochs, ["client_id"], "_bucket", ["b"], _TOTALS)
    return epochs.where(F.col("n_active") > 0).select(
        "client_id", F.col("b").alias("epoch_start"), F.col("next_b").alias("epoch_end"),
        F.col("n_active").cast("int").alias("n_active"), (F.col("_with_masks") > 0).alias("has_mask_rules"),
        F.concat_ws("-", "n_active", F.hex("_set_high"), F.hex("_set_low")).alias("set_id"))


def cut_to_points(intervals: DataFrame, points: DataFrame) -> DataFrame:
    """Intervals cut to the time that all points span; ``points`` has a second ``t``."""
    first, last = points.agg(F.min("t"), F.max("t")).first()
    return (intervals.withColumn("lo", F.greatest("lo", F.lit(first).cast("long")))
            .withColumn("hi", F.least("hi", F.lit(last).cast("long"))).where(F.col("lo") <= F.col("hi")))


def epochs_at(intervals: DataFrame, points: DataFrame) -> DataFrame:
    """Epochs that hold a point; ``points`` has client_id and a second ``t``."""
    wanted = points.select(F.col("client_id").alias("_client"), "t", bucket_of(F.col("t"), SECONDS_PER_DAY).alias("_day")).distinct()
    epochs = rule_epochs(intervals)
    hit = (explode_buckets(epochs, "epoch_start", "epoch_end", SECONDS_PER_DAY)
           .join(wanted, F.expr("client_id = _client and _bucket = _day and epoch_start <= t and t < epoch_end"), "left_semi"))
    return hit.select(*epochs.columns).distinct()


def set_members(epochs: DataFrame, intervals: DataFrame) -> DataFrame:
    """(set, instruction) rows: client_id, set_id, instruction_id, inst.

    The instructions are looked up at the start of the first epoch of each set.
    """
    firsts = epochs.groupBy(*SET_KEYS).agg(F.min("epoch_start").alias("_start"))
    iv = intervals.select("client_id", "instruction_id", F.col("lo").alias("_lo"),
                          (F.least("hi", F.lit(LAST_SECOND)) + 1).alias("_hi_excl"), "inst")
    return (point_in_interval_join(firsts, iv, ["client_id"], "_start", "_lo", "_hi_excl", SECONDS_PER_DAY, how="inner")
            .select(*SET_KEYS, "instruction_id", "inst"))


def resolved_sets(members: DataFrame) -> DataFrame:
    """Everything a request needs of each set, resolved once.

    Columns: client_id, set_id, rules (ordered mask rules), rules_json, routes
    (ordered blocked routes), inject (header map to set), has_headers.
    """
    out = (members.select(*SET_KEYS).distinct()
           .join(rl.resolve(members, SET_KEYS), SET_KEYS, "left")
           .join(rl.route_list(members, SET_KEYS), SET_KEYS, "left")
           .join(rl.header_map(members, SET_KEYS), SET_KEYS, "left"))
    return (out.withColumn("rules_json", F.when(F.col("rules").isNotNull(), rl.rules_json(F.col("rules"))))
            .withColumn("has_headers", F.coalesce(F.size("inject") > 0, F.lit(False))))


def compiled_versions(intervals: DataFrame) -> DataFrame:
    """Each interval with what its instruction does alone, resolved once per stored text.

    Columns: client_id, instruction_id, priority, lo, hi, has_mask, rules, routes, inject.
    """
    bodies = intervals.select("client_id", F.col("mark").alias("set_id"), "instruction_id", "inst").dropDuplicates(SET_KEYS)
    alone = resolved_sets(bodies).select(*SET_KEYS, "rules", "routes", "inject")
    return (intervals.select("client_id", F.col("mark").alias("set_id"), "instruction_id", F.col("inst.priority").alias("priority"), "lo", "hi",
                             (F.size("inst.mask_rules") > 0).alias("has_mask"))
            .join(alone, SET_KEYS).drop("set_id"))
