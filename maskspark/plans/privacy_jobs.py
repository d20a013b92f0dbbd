"""Reports on what the masking rules leave open: values without a rule, and people who can still be told apart."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from maskspark.operators import coverage
from maskspark.plans.instruction_jobs import default_store_moment
from maskspark.plans.masking_jobs import PROFILE_JSON, PROFILE_KEEP, client_rules_at, mask_profiles
from maskspark.session import stage
from maskspark.sources.tables import read_table

# Attributes by which people are singled out, in the order in which pairs name them.
ATTRIBUTES = ["full_name", "email", "phone", "card_number", "ssn", "birth_year", "postcode"]
SMALL_GROUP = 5


def uncovered_pii_scan(spark: SparkSession, base_dir: str, as_of: int | None = None) -> DataFrame:
    """E-mail addresses and card numbers in profiles per client and path, and how many no rule in force masks.

    ``as_of`` defaults to the time of the store dump.  List indexes are ``*`` in
    paths.  Values below the depth that masking reaches count as unmasked.
    """
    store = read_table(spark, base_dir, "instruction_store")
    rules = client_rules_at(store, default_store_moment(store) if as_of is None else as_of)
    profiles = read_table(spark, base_dir, "profiles")
    return coverage.coverage_by_path(coverage.text_values(profiles, rules, PROFILE_KEEP, PROFILE_JSON))


def singled_out(people: DataFrame, attributes: dict[str, Column], k: int) -> DataFrame:
    """How far people of a client can be told apart by each attribute and each pair of attributes.

    ``people`` has client_id and profile_id, a person possibly in several rows.
    Rows with the same values, null included, form a group, whose size is its number
    of different people.  Columns: client_id, attributes (names joined by '+'),
    people, groups, smallest (group size), at_risk (people in a group smaller than ``k``).

    Each row is expanded once to all sets of attributes.  A group's people are
    made distinct before they are counted, so that a value which most people
    share is counted in many tasks.
    """
    names = list(attributes)
    sets = [(a,) for a in names] + list(combinations(names, 2))
    keys = F.array(*[F.struct(F.lit("+".join(s)).alias("attributes"), attributes[s[0]].cast("string").alias("first"),
                              (attributes[s[1]].cast("string") if len(s) == 2 else F.lit(None).cast("string")).alias("second")) for s in sets])
    members = stage(people.select("client_id", "profile_id", F.explode(keys).alias("grp")).distinct(), "group-members")
    groups = stage(members.groupBy("client_id", "grp").agg(F.count("*").alias("size")), "groups")
    # Small groups have few members, and adaptive execution splits the rows of large ones, which find no partner.
    exposed = members.join(groups.where(F.col("size") < k), ["client_id", "grp"], "left_semi")
    at_risk = (exposed.select("client_id", "grp.attributes", "profile_id").distinct()
               .groupBy("client_id", "attributes").agg(F.count("*").alias("at_risk")))
    total = people.select("client_id", "profile_id").distinct().groupBy("client_id").agg(F.count("*").alias("people"))
    return (groups.groupBy("client_id", "grp.attributes").agg(F.count("*").alias("groups"), F.min("size").alias("smallest"))
            .join(total, "client_id").join(at_risk, ["client_id", "attributes"], "left")
            .select("client_id", "attributes", "people", "groups", "smallest", F.coalesce("at_risk", F.lit(0)).cast("bigint").alias("at_risk")))


def reidentification_risk(spark: SparkSession, base_dir: str, as_of: int | None = None, k: int = SMALL_GROUP) -> DataFrame:
    """People who can still be singled out in the masked profiles, by each attribute and each pair of attributes.

    ``as_of`` defaults to the time of the store dump.
    """
    store = read_table(spark, base_dir, "instruction_store")
    rules = client_rules_at(store, default_store_moment(store) if as_of is None else as_of)
    profiles = read_table(spark, base_dir, "profiles").select("profile_id", "client_id", "address", *ATTRIBUTES[:-1])
    masked = stage(mask_profiles(profiles, rules).select("client_id", "profile_id", *ATTRIBUTES[:-1], "address.postcode"), "masked-attributes")
    return singled_out(masked, {name: F.col(name) for name in ATTRIBUTES}, k)
