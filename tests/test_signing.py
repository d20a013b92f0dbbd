import base64
import hashlib
import hmac

from pyspark.sql import functions as F

from maskspark.functions import signing


def test_hmac_matches_standard_library(spark):
    # Keys and messages are made up for the test; one key is longer than a block.
    rows = [("tk_" + "a" * 40, "1.0.id.type.CLIENT.1772411061.n.eyJ9"), ("short", ""),
            ("k" * 100, "long key"), ("ключ", "сообщение")]
    df = spark.createDataFrame(rows, "k string, m string")
    got = df.select("k", "m", signing.hmac_sha256_hex(F.col("k"), F.col("m")).alias("h")).collect()
    for r in got:
        assert r.h == hmac.new(r.k.encode(), r.m.encode(), hashlib.sha256).hexdigest()


def test_canonical_json_rules():
    assert signing.canonical_json_text('{"b": 2, "a": {"d": [3, {"z": 1, "y": 2}], "c": "x/y"}}') == \
        '{"a":{"c":"x\\/y","d":[3,{"y":2,"z":1}]},"b":2}'
    assert signing.canonical_json_text('{"e": {}, "u": "é😀"}') == '{"e":[],"u":"\\u00e9\\ud83d\\ude00"}'
    assert signing.canonical_json_text('{"a": 1}') == signing.canonical_json_text('{ "a" : 1 }')


def test_base64url_unpadded_single_line(spark):
    text = "x" * 200 + "?>"
    got = spark.range(1).select(signing.base64url(F.lit(text)).alias("b")).first().b
    assert got == base64.urlsafe_b64encode(text.encode()).decode().rstrip("=")
