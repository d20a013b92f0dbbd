import json

from maskspark.functions.jsonmask import RuleSet, mask_document, walk_keys

EMAIL_RULE = {"rule_id": "r1", "key": "email", "match_type": "exact", "mask_strategy": "full_redact",
              "pattern": None, "mask_char": "X", "separator": "-"}


def rules(*extra):
    return RuleSet([EMAIL_RULE, *extra])


def test_nested_object_masked_and_order_kept():
    text, masked, failed, hits = mask_document('{"user": {"name": "A", "email": "a@b"}, "n": 1}', rules())
    assert (text, masked, failed, hits) == ('{"user":{"name":"A","email":"[REDACTED]"},"n":1}', True, False, [0])


def test_list_items_keyed_by_index():
    text, *_ = mask_document('{"email": ["a@b", "c@d"]}', rules())
    assert text == '{"email":["a@b","c@d"]}'
    zero = {"rule_id": "z", "key": "0", "match_type": "exact", "mask_strategy": "full_redact"}
    text, *_ = mask_document('{"tags": ["x", "y"]}', rules(zero))
    assert text == '{"tags":["[REDACTED]","y"]}'


def test_matched_container_is_walked_not_masked():
    text, *_ = mask_document('{"email": {"email": "x"}}', rules())
    assert text == '{"email":{"email":"[REDACTED]"}}'


def test_depth_limit():
    doc = {"secret": "top"}
    node = doc
    for _ in range(25):
        node["child"] = {"secret": "deep"}
        node = node["child"]
    secret = {"rule_id": "s", "key": "secret", "match_type": "exact", "mask_strategy": "full_redact"}
    text, *_ = mask_document(json.dumps(doc), RuleSet([secret]))
    out = json.loads(text)
    depth, node = 0, out
    seen = []
    while isinstance(node, dict):
        seen.append(node["secret"])
        node = node.get("child")
        depth += 1
    assert seen[:21] == ["[REDACTED]"] * 21
    assert set(seen[21:]) == {"deep"}


def test_scalars_and_encoding():
    r = {"rule_id": "p", "key": "v", "match_type": "exact", "mask_strategy": "last4_only"}
    text, *_ = mask_document('{"v": 123456, "w": 10.0, "x": {}, "u": "é/ü", "b": true}', RuleSet([r]))
    assert text == '{"v":"XX3456","w":10,"x":[],"u":"é/ü","b":true}'
    bool_rule = {"rule_id": "b", "key": "b", "match_type": "exact", "mask_strategy": "hash_stable"}
    text, *_ = mask_document('{"b": false}', RuleSet([bool_rule]))
    assert text == '{"b":"e3b0c44298fc1c14"}'


def test_pass_through_cases():
    for body in [None, "", "42", '"text"', "<html>", '{"a": 1', "null"]:
        assert mask_document(body, rules())[:3] == (body, False, False)


def test_unencodable_fails():
    # Made-up body with a number that overflows to infinity.
    text, masked, failed, _ = mask_document('{"email": "a", "big": 1e400}', rules())
    assert text is None and failed


def test_regex_rule_with_flags():
    r = {"rule_id": "m", "key": "", "match_type": "regex", "pattern": "/(e-?mail)$/i", "mask_strategy": "email_domain_only"}
    text, *_ = mask_document('{"E-Mail": "x@y.z", "mail": "q"}', RuleSet([r]))
    assert text == '{"E-Mail":"****@y.z","mail":"q"}'


def test_walk_keys():
    assert walk_keys('{"a": [1, {"b": 2}], "c": {}}') == ["a", "0", "1", "b", "c"]
    assert walk_keys("not json") == []
