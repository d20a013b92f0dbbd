import re

import pytest
from maskspark.operators.rules import with_rule_regex


KEYS = ["credit_card", "card_number", "email", "Email", "e-mail", "phone", "mobile_phone", "ssn",
        "address1", "addr", "0", ""]


def _glob_brute(glob, path):
    """Plain recursive glob matcher used as an independent check."""
    if not glob:
        return not path
    g = glob[0]
    if g == "*":
        return any(_glob_brute(glob[1:], path[i:]) for i in range(len(path) + 1))
    if not path:
        return False
    if g == "?":
        return _glob_brute(glob[1:], path[1:])
    if g == "[":
        end = glob.find("]", 2 if glob[1:2] in ("!", "^") else 1)
        if end > 0:
            body = glob[1:end]
            neg = body[:1] in ("!", "^")
            members = body[1:] if neg else body
            hit = any(a <= path[0] <= b for a, b in _ranges(members))
            return (hit != neg) and _glob_brute(glob[end + 1:], path[1:])
    return path[0] == g and _glob_brute(glob[1:], path[1:])


def _ranges(members):
    out, i = [], 0
    while i < len(members):
        if i + 2 < len(members) and members[i + 1] == "-":
            out.append((members[i], members[i + 2]))
            i += 3
        else:
            out.append((members[i], members[i]))
            i += 1
    return out


GLOBS = ["*", "api/*/search", "api/v?/accounts/*", "[!h]ealth", "*.php", "", "admin/users/*", "login"]
PATHS = ["api/v1/search", "api/v1/x/search", "api/v2/accounts/9/cards", "health", "wealth",
         "index.php", "", "admin/users/7", "/admin/users/7", "login", "Login", "api/v12/accounts/1"]


# Keys and whether each expression finds them: braces and brackets that are literal, counts, quoted text, and sets.
LITERAL_MARKS = [
    ("/^{user}_/", {"{user}_x": True, "user_x": False}),
    ("/{/", {"a{b": True, "ab": False}),
    ("/x{,3}/", {"x{,3}": True, "xxx": False}),
    ("/^x{2,3}$/", {"xx": True, "x": False}),
    ("/[[]/", {"a[0]": True, "a": False}),
    ("/^[a&&b]+$/", {"a&b": True, "c": False}),
    ("/^[[:alpha:][]+$/", {"ab[": True, "a1": False}),
    (r"/\Qa.b\E$/", {"xa.b": True, "xacb": False}),
    (r"/^\p{Lu}/", {"Ab": True, "ab": False}),
    (r"/^\p{Greek}+$/", {"αβ": True, "ab": False}),
]


def test_expressions_that_the_jvm_refuses_do_not_stop_the_others(spark):
    """The second has an escape that only one of the two dialects knows."""
    rows = [("exact", None), ("regex", r"/\mab/"), ("regex", "/^mail/"), ("regex", "/[/")]
    rules = with_rule_regex(spark.createDataFrame(rows, "match_type string, pattern string"))
    got = {r.pattern: r.java_regex for r in rules.collect()}
    assert got == {None: None, r"/\mab/": None, "/^mail/": "^mail", "/[/": None}
