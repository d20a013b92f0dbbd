import pytest
from pyspark.sql import functions as F

from maskspark.functions import masks
from maskspark.functions.jsonmask import mask_text

CASES = [
    ("partial_last4", "4111 1111 1111 1234", "XXXX-XXXX-1234"),
    ("partial_last4", "411", "XXXX-XXXX-X411"),
    ("partial_last4", "", "XXXX-XXXX-XXXX"),
    ("email_domain_only", "a.b@x.test", "****@x.test"),
    ("email_domain_only", "a@b@c", "****@b@c"),
    ("email_domain_only", "no-at-sign", "****"),
    ("last4_only", "+1 (555) 123-4567", "XXXXXXX4567"),
    ("last4_only", "057", "057"),
    ("last4_only", "", ""),
    ("hash_stable", "abc123", "6ca13d52ca70c883"),
    ("full_redact", "123-45-6789", "[REDACTED]"),
    ("Full_Redact", "x", "[REDACTED]"),
    ("", "x", "[REDACTED]"),
    ("tokenize", "x", "[REDACTED]"),
]


@pytest.mark.parametrize("strategy,value,expected", CASES)
def test_strategy_golden(spark, strategy, value, expected):
    got = spark.range(1).select(masks.apply_strategy(F.lit(value), F.lit(strategy)).alias("m")).first().m
    assert got == expected
    assert mask_text(value, strategy, "X", "-") == expected


PUBLISHED = [
    ("partial_last4", "4111111111111234", "XXXX-XXXX-XXXX-1234"),
    ("partial_last4", "123", "123"),
    ("email_domain_only", "not-an-email", "[REDACTED]"),
    ("email_domain_only", "user@example.com", "****@example.com"),
    ("last4_only", "5551234567", "****4567"),
]


@pytest.mark.parametrize("strategy,value,expected", PUBLISHED)
def test_published_profile(spark, strategy, value, expected):
    expr = masks.apply_strategy(F.lit(value), F.lit(strategy), "*", "", profile="published")
    assert spark.range(1).select(expr.alias("m")).first().m == expected
    assert mask_text(value, strategy, "*", "", "published") == expected


def test_code_profile_with_test_characters(spark):
    # With mask character '*' and no separator the code path keeps two groups.
    expr = masks.apply_strategy(F.lit("4111111111111234"), F.lit("partial_last4"), "*", "")
    assert spark.range(1).select(expr.alias("m")).first().m == "********1234"


def test_null_stays_null(spark):
    expr = masks.apply_strategy(F.lit(None).cast("string"), F.lit("full_redact"))
    assert spark.range(1).select(expr.alias("m")).first().m is None


def test_multi_character_mask_char_pads_like_python(spark):
    for value in ["1", "12", "", "a9"]:
        expr = masks.partial_last4(F.lit(value), "ab", "|")
        got = spark.range(1).select(expr.alias("m")).first().m
        assert got == mask_text(value, "partial_last4", "ab", "|")


def test_php_text(spark):
    df = spark.createDataFrame(
        [(1.0, True, 7), (-0.0, False, -3), (10.5, None, None), (1e7, True, 0), (0.1 + 0.2, False, 1)],
        "b double, v boolean, y int")
    schema = {f.name: f.dataType for f in df.schema.fields}
    rows = df.select(*[masks.php_text(c, schema[c]).alias(c) for c in ["b", "v", "y"]]).collect()
    assert [tuple(r) for r in rows] == [
        ("1", "1", "7"), ("-0", "", "-3"), ("10.5", None, None), ("10000000", "1", "0"),
        ("0.30000000000000004", "", "1")]
