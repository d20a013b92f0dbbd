"""Reading of message units that are hard to read. All messages are made up for the tests."""

import json
from datetime import datetime

from maskspark.functions import signing
from maskspark.functions.jsonmask import RuleSet, mask_document
from maskspark.sources import envelopes


def nested(levels: int) -> str:
    return '{"a":' * levels + "1" + "}" * levels


def units(spark, rows):
    table = spark.createDataFrame([(i, datetime(2026, 3, 4), channel, raw) for i, (channel, raw) in enumerate(rows)],
                                  "delivery_id long, received_at timestamp, channel string, raw string")
    return {(r.delivery_id, r.pos): r for r in envelopes.decode_envelope(envelopes.message_units(table)).collect()}


def test_text_behind_an_object_makes_a_unit_malformed(spark):
    good = ['{"client_id":"A","payload":{"l":[{"x":1}]}}', ' {"client_id":"A"}\n']
    bad = ['{"client_id":"A"}]xyz', '{"client_id":"A"}}xyz', '{"client_id":"A"} ]{}', '{"client_id":"A"},{}', "[1]", "", '{"client_id":']
    got = units(spark, [("push", raw) for raw in good + bad])
    assert [got[i, 0].malformed for i in range(len(good + bad))] == [False] * len(good) + [True] * len(bad)


def test_deep_objects_and_long_numbers_are_read(spark):
    deep, digits = nested(1_200), "9" * 1_200
    got = units(spark, [("push", f'{{"client_id":"A","issued_at":7,"payload":{deep}}}'), ("push", f'{{"nonce":"n","payload":{{"n":{digits}}}}}'),
                        ("poll", f'{{"instructions":[{{"client_id":"B","payload":{deep}}},3]}}')])
    assert got[0, 0].payload == deep and got[0, 0].client_id == "A" and got[0, 0].issued_at == 7
    assert got[1, 0].payload == f'{{"n":{digits}}}' and not got[1, 0].malformed
    assert got[2, 0].client_id == "B" and got[2, 0].payload == deep and got[2, 1].malformed


def test_text_items_of_a_poll_list_are_no_objects(spark):
    looks_like_one = json.dumps('{"client_id":"A"}')
    repeated = '{"client_id":"A","client_id":"B"}'
    got = units(spark, [("poll", f'{{"instructions":[{looks_like_one},{repeated}]}}'), ("poll", f'{{"instructions":[{looks_like_one}]}}')])
    assert got[0, 0].malformed and got[1, 0].malformed
    assert got[0, 1].client_id == "B"


def test_deep_payloads_are_signed_and_masked():
    text = f'{{"email":"a@b.test","x":{nested(3_000)}}}'
    assert signing.canonical_json_text(text) == text
    masked, done, failed, _ = mask_document(text, RuleSet([{"key": "email", "match_type": "exact", "mask_strategy": "full_redact"}]))
    assert done and not failed and masked == text.replace("a@b.test", "[REDACTED]")
