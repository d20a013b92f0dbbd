"""The leak walker against a differential check on the masker itself.

With redact-only rules every value the walk masks becomes '[REDACTED]'.  A
value is named by the rules when its own key matches one, or when it is a
list item under a key that matches one; the named values that come out of
the masker unchanged are exactly the leaks.
"""

import json
import random

from pyspark.sql import functions as F

from maskspark.functions.jsonmask import (BELOW_DEPTH_LIMIT, LIST_SCALAR_UNDER_MATCHED_KEY, REDACTED, RuleSet,
                                          decode, find_leaks, find_leaks_udf, mask_document)

RULES = [
    {"rule_id": "r-email", "match_type": "exact", "key": "email", "mask_strategy": "full_redact"},
    {"rule_id": "r-tags", "match_type": "exact", "key": "tags", "mask_strategy": "full_redact"},
    {"rule_id": "r-card", "match_type": "regex", "pattern": "/^card/i", "mask_strategy": "full_redact"},
]
KEYS = ["email", "tags", "Card_no", "name", "0", "1", "note"]


def _doc(rnd, depth):
    if depth > 24 or rnd.random() < 0.3:
        return rnd.choice(["a@b.test", "x", 12, 3.5, True, None, ""])
    if rnd.random() < 0.5:
        return {rnd.choice(KEYS): _doc(rnd, depth + 1) for _ in range(rnd.randint(0, 3))}
    return [_doc(rnd, depth + 1) for _ in range(rnd.randint(0, 3))]


def _named_unmasked(original, masked, rules, path="", parent_rule=None, in_list=False):
    found = set()
    items = original.items() if isinstance(original, dict) else ((str(i), v) for i, v in enumerate(original))
    out_items = dict(masked.items()) if isinstance(masked, dict) else {str(i): v for i, v in enumerate(masked)}
    for key, value in items:
        p = path + "/" + key.replace("~", "~0").replace("/", "~1")
        rule = rules.first_match(key)
        out = out_items.get(key)
        if isinstance(value, (dict, list)):
            found |= _named_unmasked(value, out if isinstance(out, (dict, list)) else type(value)(), rules, p,
                                     rule, isinstance(value, list))
        elif value is not None and (rule is not None or (in_list and parent_rule is not None)) and out != REDACTED:
            found.add(p)
    return found


def test_leaks_equal_named_values_the_masker_keeps():
    rnd = random.Random(11)
    rules = RuleSet(RULES)
    checked = 0
    for _ in range(400):
        doc = {"root": _doc(rnd, 1)}
        text = json.dumps(doc)
        out_text, masked, failed, _ = mask_document(text, rules)
        assert masked and not failed
        want = _named_unmasked(decode(text), json.loads(out_text), rules)
        got = {leak[1] for leak in find_leaks(text, rules)}
        assert got == want
        checked += len(want)
    assert checked > 0


def test_leak_kinds_on_a_built_document():
    deep = {"email": "deep@x.test"}
    for _ in range(21):
        deep = {"n": deep}
    text = json.dumps({"email": "a@b.test", "tags": ["vip", None, {"email": "c@d.test"}], "wrap": deep})
    leaks = {(kind, path) for kind, path, _, _, _ in find_leaks(text, RuleSet(RULES))}
    assert (LIST_SCALAR_UNDER_MATCHED_KEY, "/tags/0") in leaks
    assert (BELOW_DEPTH_LIMIT, "/wrap" + "/n" * 21 + "/email") in leaks
    assert len(leaks) == 2


def test_leak_udf_reports_rank_and_hash(spark):
    rules_json = json.dumps(RULES)
    df = spark.createDataFrame([(1, json.dumps({"tags": ["vip"]}), rules_json), (2, "not json", rules_json),
                                (3, None, None)], "id int, body string, rules string")
    rows = df.select("id", F.explode(find_leaks_udf("body", "rules")).alias("l")).collect()
    assert [(r.id, r.l.kind, r.l.path, r.l.rank) for r in rows] == [(1, LIST_SCALAR_UNDER_MATCHED_KEY, "/tags/0", 1)]
    assert len(rows[0].l.value_hash) == 16
