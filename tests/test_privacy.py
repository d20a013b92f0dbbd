"""Reports on uncovered values and on people who can be singled out, against plain loops. All data is made up for the tests."""

import json
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from maskspark.operators import coverage
from maskspark.plans import masking_jobs, privacy_jobs

RULES = [("email", "exact"), ("0", "exact"), ("/^card/", "regex"), ("secret", "exact")]
SCHEMA = ("profile_id long, client_id string, email string, note string, contacts array<struct<email:string,kind:string>>, "
          "tags array<string>, attrs map<string,string>, extra_json string")


def client_rules(spark, client):
    rules, text = masking_jobs.literal_rules([(key, kind, "full_redact") for key, kind in RULES])
    return spark.range(1).select(F.lit(client).alias("client_id"), rules.alias("rules"), text.alias("rules_json"))


def matched(key):
    return any(key == k if kind == "exact" else re.search(k.strip("/"), key) for k, kind in RULES)


def plain_walk(value, path=(), depth=0):
    items = value.items() if isinstance(value, dict) else ((str(i), v) for i, v in enumerate(value))
    for key, child in items:
        here = path + ("*" if isinstance(value, list) else key,)
        if isinstance(child, (dict, list)):
            yield from plain_walk(child, here, depth + 1)
        elif isinstance(child, str):
            yield ".".join(here), child, depth <= 20 and matched(key)


def kind_of(text):
    text = text.strip(" \t\n\r\f\v")
    name, at, rest = text.partition("@")
    if at and name and "." in rest and "@" not in rest and not re.search(r"\s", text):
        return "email"
    return "card" if re.fullmatch("[0-9]{13,19}", text.replace(" ", "").replace("-", "")) else None


def deep(levels, value):
    for _ in range(levels):
        value = {"d": value}
    return value


def test_uncovered_values_equal_plain_walk(spark):
    extras = [{"user": {"email": "a@b.test", "mail": " c@d.test\n"}, "cards": ["4111-1111 1111 1111", "4222222222222"]}, deep(25, {"email": "e@f.test"}),
              deep(18, {"email": "g@h.test"}), [["i@j.test"], {"card_1": "4111111111111111", "n": 4111111111111111}], {}]
    texts = [json.dumps(x) for x in extras] + [None, "", "k@l.test", '{"broken": "m@n.test"', '"o@p.test"']
    rows = [(i, "AB"[i % 2], "q@r.test", "see q@r.test", [("s@t.test", "x"), None, (None, "4111 1111 1111 1111")], ["u@v.test", None, "w@x.test"],
             {"email": "y@z.test", "other": "y@z.test", "no": None}, text) for i, text in enumerate(texts * 2)]
    rows.append((99, "A", None, None, None, None, None, None))
    found = coverage.coverage_by_path(coverage.text_values(spark.createDataFrame(rows, SCHEMA), client_rules(spark, "A"),
                                                           ("profile_id", "client_id"), ("extra_json",)))
    want = defaultdict(Counter)
    for _, client, email, note, contacts, tags, attrs, extra in rows:
        row = {"email": email, "note": note, "contacts": [c and dict(zip(("email", "kind"), c)) for c in contacts or []], "tags": tags or [],
               "attrs": attrs or {}}
        values = list(plain_walk(row))
        try:
            document = json.loads(extra or "")
        except ValueError:
            document = None
        if isinstance(document, (dict, list)):
            values += [("extra_json." + path, text, hit) for path, text, hit in plain_walk(document)]
        elif extra is not None:
            values.append(("extra_json", extra, False))
        for path, text, hit in values:
            if kind_of(text):
                want[client, path, kind_of(text)].update(found=1, uncovered=int(client == "B" or not hit))
    assert {(r.client_id, r.path, r.kind): (r.found, r.uncovered) for r in found.collect()} == {
        key: (n["found"], n["uncovered"]) for key, n in want.items()}


@pytest.mark.parametrize("k", [2, 5])
def test_singled_out_people_equal_plain_groups(spark, k):
    draw = random.Random(4)
    rows = [(draw.choice("AAAB"), draw.randint(0, 40), *[draw.choice([None, "", "x", "y", str(draw.randint(0, 9))]) for _ in range(3)]) for _ in range(120)]
    people = spark.createDataFrame(rows, "client_id string, profile_id long, a string, b string, c string")
    got = {(r.client_id, r.attributes): tuple(r)[2:] for r in privacy_jobs.singled_out(people, {n: F.col(n) for n in "abc"}, k).collect()}
    want = {}
    for client in "AB":
        mine = [r for r in rows if r[0] == client]
        for names in [*"abc", *combinations("abc", 2)]:
            groups = defaultdict(set)
            for r in mine:
                groups[tuple(r[2 + "abc".index(n)] for n in names)].add(r[1])
            small = set().union(*[g for g in groups.values() if len(g) < k])
            want[client, "+".join(names)] = (len({r[1] for r in mine}), len(groups), min(map(len, groups.values())), len(small))
    assert got == want


def test_more_attributes_never_hide_people(spark, tiny):
    rows = {(r.client_id, r.attributes): r for r in privacy_jobs.reidentification_risk(spark, tiny).collect()}
    clients = {c for c, _ in rows}
    assert len(rows) == 28 * len(clients) and len(clients) > 1
    for (client, names), r in rows.items():
        for name in names.split("+"):
            alone = rows[client, name]
            assert r.groups >= alone.groups and r.at_risk >= alone.at_risk and r.smallest <= alone.smallest and r.people == alone.people
