"""Declarations of classes, methods and functions in PHP source text.

A small scanner, not a grammar: comments, strings, heredocs and text outside
the code are blanked first, so that keywords and braces inside them do not
count.  What remains is read as a sequence of keywords, brackets and
semicolons, from which the nesting follows.  Several declarations may share a
line.  A file whose braces do not balance yields no declarations at all.

The scan of one file is a per-row helper; Spark distributes the files and
joins the declarations to the extraction targets.
"""

from __future__ import annotations

import re
from bisect import bisect_right

import pandas as pd
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

DECLARATION_TYPE = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("parent", T.StringType()),
    T.StructField("start_line", T.IntegerType()),
    T.StructField("end_line", T.IntegerType()),
    T.StructField("doc_block", T.StringType()),
    T.StructField("source_code", T.StringType()),
]))

_OPEN_TAG = re.compile(r"<\?(?:php\b|=)", re.IGNORECASE)
# Comments, heredocs, strings, and text between a closing and the next opening tag.
_NO_CODE = re.compile(r"""
    /\*.*?(?:\*/|\Z)
  | (?://|\#(?!\[))(?:(?!\?>)[^\n])*
  | <<<[ \t]*(["']?)([^\W\d]\w*)\1\r?\n.*?^[ \t]*\2\b
  | '(?:\\.|[^'\\])*(?:'|\Z)
  | "(?:\\.|[^"\\])*(?:"|\Z)
  | `(?:\\.|[^`\\])*(?:`|\Z)
  | \?>.*?(?:<\?(?:php\b|=)|\Z)
""", re.VERBOSE | re.DOTALL | re.MULTILINE | re.IGNORECASE)
_TOKEN = re.compile(r"""
    [(){};]
  | (?<![\w$\\]) (?<!->) (?<!::)
    (?P<start>(?:(?:public|protected|private|static|abstract|final|readonly)\s+)*)
    (?: function\s*&?\s*(?P<function>[^\W\d]\w*)\s*\(
      | (?P<type>class|interface|trait|enum)\s+(?!(?:extends|implements)\b)(?P<name>[^\W\d]\w*)
        (?=\s*(?:\{|:|extends\b|implements\b))
      | (?P<unnamed>class)\b(?!\s*(?:=|,|:|\))) )
""", re.VERBOSE | re.IGNORECASE)


def _blanked(match: re.Match) -> str:
    return re.sub(r"[^\n]", " ", match[0])


def _code_only(text: str) -> tuple[str, dict[int, str]]:
    """The text with all but code blanked (same length), and its doc comments by the place where they end."""
    docs: dict[int, str] = {}

    def blank(match: re.Match) -> str:
        if match[0].startswith("/**"):
            docs[match.end()] = match[0]
        return _blanked(match)

    tag = _OPEN_TAG.search(text)
    begin = tag.end() if tag else 0
    head = re.sub(r"[^\n]", " ", text[:begin])
    # Keep the places of the whole text: the head is scanned as blanks.
    return _NO_CODE.sub(blank, head + text[begin:]), docs


def _doc_above(text: str, docs: dict[int, str], start: int) -> str | None:
    """The doc comment that ends right before ``start``, at most one line break away."""
    end = len(text[:start].rstrip())
    return docs.get(end) if text.count("\n", end, start) <= 1 else None


def declarations(text: str | None) -> list[dict]:
    """All class, method and function declarations of a source text, in text order.

    A function that is a direct member of a class, interface, trait or enum is
    a ``method``; any other named one is a ``function``.  ``parent`` names the
    innermost such type around a declaration.  A declaration starts at its
    attributes or modifiers and ends at its closing brace or semicolon.
    """
    if not text:
        return []
    code, docs = _code_only(text)
    breaks = [m.start() for m in re.finditer("\n", text)]
    found: list[dict] = []
    waiting: list[tuple[int, bool, str | None, dict | None]] = []   # (open parentheses, is a type, its name, declaration)
    scopes: list[tuple[bool, str | None, dict | None]] = []         # one for each open brace
    parentheses = statement = 0

    def finish(decl: dict | None, end: int) -> None:
        if decl is not None:
            begin = decl.pop("begin")
            indent = text.rfind("\n", 0, begin) + 1
            decl["end_line"] = bisect_right(breaks, end - 1) + 1
            decl["source_code"] = text[begin if text[indent:begin].strip() else indent:end]

    for token in _TOKEN.finditer(code):
        sign = token[0]
        if sign == "(":
            parentheses += 1
        elif sign == ")":
            parentheses -= 1
        elif sign == "{":
            opened = waiting and waiting[-1][0] == parentheses
            scopes.append(waiting.pop()[1:] if opened else (False, None, None))
            statement = token.end()
        elif sign == "}":
            if not scopes:
                return []
            finish(scopes.pop()[2], token.end())
            statement = token.end()
        elif sign == ";":
            if waiting and waiting[-1][0] == parentheses:
                finish(waiting.pop()[3], token.end())
            statement = token.end()
        else:
            name = token["function"] or token["name"]
            is_type = token["function"] is None
            decl = None
            if not is_type or (token["type"] or "").lower() == "class":
                begin = token.start()
                lead = code[statement:begin]
                if lead.lstrip().startswith("#["):
                    begin = statement + len(lead) - len(lead.lstrip())
                member = bool(scopes) and scopes[-1][0]
                decl = {"kind": "class" if is_type else "method" if member else "function", "name": name,
                        "parent": next((s[1] for s in reversed(scopes) if s[0]), None),
                        "start_line": bisect_right(breaks, begin - 1) + 1, "end_line": None,
                        "doc_block": _doc_above(text, docs, token.start()) or _doc_above(text, docs, begin),
                        "source_code": None, "begin": begin}
                found.append(decl)
            waiting.append((parentheses, is_type, name, decl))
            parentheses += not is_type
    return [] if scopes else [d for d in found if d["end_line"] is not None]


@pandas_udf(DECLARATION_TYPE)
def declarations_udf(texts: pd.Series) -> pd.Series:
    """Vectorised :func:`declarations` over a column of file texts."""
    return texts.map(declarations)
