"""Reading and writing decoded JSON of any depth with loops instead of recursion."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def write_json(value, scalar: Callable[[object], str], name: Callable[[str], str],
               entries: Callable[[dict], Iterable[tuple]] = dict.items, empty_object: str = "[]") -> str:
    """Compact JSON text of a decoded value.

    ``scalar`` and ``name`` write single values and keys, ``entries`` gives the
    entries of an object in the order in which they are written.
    """
    parts: list[str] = []
    # What is still to be written, last first: finished text or values.
    waiting: list[tuple[bool, object]] = [(False, value)]
    while waiting:
        finished, item = waiting.pop()
        if finished:
            parts.append(item)
        elif not isinstance(item, (dict, list)):
            parts.append(scalar(item))
        elif not item:
            parts.append(empty_object if isinstance(item, dict) else "[]")
        else:
            later: list[tuple[bool, object]] = []
            if isinstance(item, dict):
                for key, child in entries(item):
                    later += [(True, ("," if later else "{") + name(key) + ":"), (False, child)]
                later.append((True, "}"))
            else:
                for child in item:
                    later += [(True, "," if later else "["), (False, child)]
                later.append((True, "]"))
            waiting += reversed(later)
    return "".join(parts)


class Step(NamedTuple):
    """One step down into a container: a key, or an item's index as text."""

    key: str
    in_list: bool


def scalars(value) -> Iterator[tuple[tuple[Step, ...], object]]:
    """Every non-null scalar of a decoded container in document order, with the steps that lead to it."""
    waiting: list[tuple[tuple[Step, ...], object]] = [((), value)]
    while waiting:
        steps, item = waiting.pop()
        if isinstance(item, dict):
            waiting += [(steps + (Step(key, False),), child) for key, child in reversed(item.items())]
        elif isinstance(item, list):
            waiting += [(steps + (Step(str(i), True),), item[i]) for i in range(len(item) - 1, -1, -1)]
        elif item is not None:
            yield steps, item


class Digits(str):
    """A number as it was written."""


def _refuse(name: str):
    raise ValueError(name)


def read_object(text: str | None) -> dict | None:
    """The object that a JSON text holds, numbers as :class:`Digits`; None when it is anything else."""
    try:
        value = json.loads(text or "", parse_int=Digits, parse_float=Digits, parse_constant=_refuse)
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def field_text(value) -> str | None:
    """A decoded value as the text of a field: text as it is, everything else as compact JSON."""
    if value is None or isinstance(value, str):
        return value
    return write_json(value, lambda v: v if isinstance(v, Digits) else json.dumps(v, ensure_ascii=False),
                      lambda k: json.dumps(k, ensure_ascii=False), empty_object="{}")


@pandas_udf(T.MapType(T.StringType(), T.StringType()))
def object_fields(texts: pd.Series) -> pd.Series:
    """Fields of JSON objects as text; null for other texts."""
    found = texts.map(read_object)
    return found.map(lambda value: None if value is None else {k: field_text(v) for k, v in value.items()})


@pandas_udf(T.ArrayType(T.StructType([T.StructField("text", T.StringType()), T.StructField("is_object", T.BooleanType())])))
def listed_instructions(texts: pd.Series) -> pd.Series:
    """Items of the ``instructions`` list of JSON objects; null for other texts."""
    def items(text: str | None) -> list[dict] | None:
        listed = (read_object(text) or {}).get("instructions")
        if isinstance(listed, list):
            return [{"text": field_text(item), "is_object": isinstance(item, dict)} for item in listed]
        return None
    return texts.map(items)
