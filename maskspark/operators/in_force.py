"""What the instructions in force at a row's own time mean for that row.

Writing out the whole rule list of each moment costs the number of moments
times the number of instructions in force, which grows with the square of the
log.  Here rows and instructions are sorted together by client, day and
second, and each task goes through them once: an instruction enters at its
first second and leaves after its last one.  A row gets only what can concern
it:

* ``rules``   the first rule for each key of its documents, in scanning order.
              The first rule of all is always among them, so that a row has
              rules whenever its client has;
* ``routes``  the first blocked route that matches its method and path;
* ``inject``  the merged headers.

Looking up a key in this short list finds the same rule as in the whole one: a
listed rule that comes earlier and matches the key would be its first rule.
"""

from __future__ import annotations

from bisect import insort
from collections import defaultdict
from collections.abc import Callable, Iterator
from heapq import heappop, heappush
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from maskspark.functions.jsonmask import decode
from maskspark.functions.patterns import matches_delimited, matches_path
from maskspark.functions.timecols import SECONDS_PER_DAY
from maskspark.operators.intervals import bucket_of, explode_buckets

IN_FORCE_COLUMNS = ["_active", "_has_mask", "_has_headers", "rules", "routes", "inject"]
# Matcher under which the first rule of every instruction is filed.
_ANY = ("any", None)


def document_keys(text: str | None) -> set[str]:
    """All keys of a JSON text at any depth: those of objects, and list indexes as text."""
    try:
        value = decode(text)
    except RecursionError:
        return set()
    keys: set[str] = set()
    left = [value] if value is not None else []
    while left:
        node = left.pop()
        keys.update(node if isinstance(node, dict) else map(str, range(len(node))))
        left += [v for v in (node.values() if isinstance(node, dict) else node) if isinstance(v, (dict, list))]
    return keys


def _order(entry: dict, *places: str) -> tuple:
    """Scanning order; missing values come first, as they do in the sort of a column."""
    return (entry["priority"] is not None, entry["priority"] or 0, entry["instruction_id"] or "", *[entry[p] for p in places])


class _Instructions:
    """Instructions of one client in force at a time that only moves on.

    Entries are ``(order, number, last second, value)``, sorted per matcher.
    """

    def __init__(self):
        self.ends: list[tuple[int, bool]] = []
        self.with_masks = 0
        self.numbers = count()
        self.rules: dict[tuple, list] = defaultdict(list)
        self.routes: dict[str, dict[str, list]] = defaultdict(lambda: defaultdict(list))
        self.headers: dict[str, list] = defaultdict(list)
        self.patterns_of: dict[str, list[tuple]] = {}

    def start(self, version: dict) -> None:
        last = version["hi"]
        heappush(self.ends, (last, version["has_mask"]))
        self.with_masks += version["has_mask"]
        for place, rule in enumerate(version["rules"] or []):
            entry = (_order(rule, "rule_pos"), next(self.numbers), last, rule)
            matcher = (rule["match_type"], rule["pattern"] if rule["match_type"] == "regex" else rule["key"])
            if matcher[0] == "regex" and matcher not in self.rules:
                self.patterns_of.clear()
            if matcher[0] in ("exact", "regex"):
                insort(self.rules[matcher], entry)
            if place == 0:
                insort(self.rules[_ANY], entry)
        for route in version["routes"] or []:
            if route["path_regex"] is not None:
                insort(self.routes[route["method_u"]][route["path_regex"]],
                       (_order(route, "block_pos", "route_pos"), next(self.numbers), last, route))
        for header in version["headers"] or []:
            insort(self.headers[header["folded"]], (_order(version), next(self.numbers), last, (header["name"], header["value"])))

    def move_to(self, now: int) -> None:
        while self.ends and self.ends[0][0] < now:
            self.with_masks -= heappop(self.ends)[1]

    def _first(self, entries: list, now: int) -> tuple | None:
        gone = 0
        while gone < len(entries) and entries[gone][2] < now:
            gone += 1
        del entries[:gone]
        return entries[0] if entries else None

    def _matchers(self, key: str) -> list[tuple]:
        if key not in self.patterns_of:
            self.patterns_of[key] = [m for m in self.rules if m[0] == "regex" and matches_delimited(m[1], key)]
        return [("exact", key), *self.patterns_of[key]]

    def rules_for(self, keys: set[str], now: int) -> list[dict] | None:
        matchers = {_ANY}.union(*[self._matchers(key) for key in keys])
        found = {}
        for matcher in matchers:
            entry = self._first(self.rules[matcher], now) if matcher in self.rules else None
            if entry is not None:
                found[entry[1]] = entry
        return [e[3] for e in sorted(found.values())] or None

    def route_for(self, method: str | None, path: str | None, now: int) -> list[dict] | None:
        best = None
        for path_regex, entries in (self.routes[method].items() if method in self.routes and path is not None else ()):
            entry = self._first(entries, now)
            if entry is not None and (best is None or entry < best) and matches_path(path_regex, path):
                best = entry
        return [best[3]] if best else None

    def headers_now(self, now: int) -> tuple | None:
        """Names and values to set; the last in scanning order wins."""
        for entries in self.headers.values():
            while entries and entries[-1][2] < now:
                entries.pop()
        return tuple(self.headers[name][-1][3] for name in sorted(self.headers) if self.headers[name]) or None


class _Pool:
    """Values of a column of which many rows share the same ones; each is converted once."""

    def __init__(self):
        self.places: dict[object, int] = {}
        self.values: list = []

    def place(self, key: object, value: object) -> int:
        at = self.places.setdefault(key, len(self.values))
        if at == len(self.values):
            self.values.append(value)
        return at


def _lists(rows: list[list[dict] | None], kind: pa.DataType) -> pa.Array:
    """Arrow column of lists whose items are shared between rows."""
    pool, places, offsets = _Pool(), [], []
    for items in rows:
        offsets.append(None if items is None else len(places))
        places += [pool.place(id(item), item) for item in items or []]
    values = pa.array(pool.values, kind.value_type).take(pa.array(places, pa.int32()))
    return pa.ListArray.from_arrays(pa.array([*offsets, len(places)], pa.int32()), values, type=kind)


def _sweep(documents: list[str], width: int, inject: pa.DataType) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Function over batches sorted by client, day and second that gives each row what concerns it."""

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, known = None, _Instructions()
        for batch in batches:
            versions = batch.column("_version")
            kinds = {name: versions.type.field(name).type for name in ("rules", "routes")}
            columns = [batch.column(name).to_pylist() for name in ("client_id", "_day", "_at", "_method", "_path")]
            texts = zip(*[batch.column(name).to_pylist() for name in documents]) if documents else ((),) * len(batch)
            active, masks, rules, routes, headers, pool = [], [], [], [], [], _Pool()
            for client, day, now, method, path, version, found in zip(*columns, versions.to_pylist(), texts):
                if (client, day) != group:
                    group, known = (client, day), _Instructions()
                if version is not None:
                    known.start(version)
                    continue
                if now is not None:
                    known.move_to(now)
                active.append(now is not None and bool(known.ends))
                masks.append(active[-1] and known.with_masks > 0)
                keys = set().union(*map(document_keys, found)) if active[-1] else ()
                rules.append(known.rules_for(keys, now) if active[-1] else None)
                routes.append(known.route_for(method, path, now) if active[-1] else None)
                merged = known.headers_now(now) if active[-1] else None
                headers.append(pool.place(merged, merged))
            if not active:
                continue
            kept = batch.filter(versions.is_null())
            maps = pa.array(pool.values, inject).take(pa.array(headers, pa.int32()))
            added = [pa.array(active), pa.array(masks), maps.is_valid(), _lists(rules, kinds["rules"]), _lists(routes, kinds["routes"]), maps]
            yield pa.RecordBatch.from_arrays([*kept.columns[:width], *added], names=[*kept.schema.names[:width], *IN_FORCE_COLUMNS])

    return sweep


def with_rules_in_force(rows: DataFrame, versions: DataFrame, second: Column, documents: list[str], method: Column | None = None,
                        path: Column | None = None) -> DataFrame:
    """Add what the instructions in force at ``second`` mean for each row of a client.

    ``versions`` comes from :func:`maskspark.operators.epochs.compiled_versions`
    and ``documents`` names columns of JSON text whose keys are looked up.
    New columns: _active, _has_mask, _has_headers, rules, routes, inject, null
    or false where nothing applies.
    """
    text = F.lit(None).cast("string")
    own = rows.select("*", bucket_of(second, SECONDS_PER_DAY).alias("_day"), second.alias("_at"),
                      (text if method is None else F.upper(method)).alias("_method"),
                      (text if path is None else F.regexp_replace(path, "^/+", "")).alias("_path"))
    days = explode_buckets(versions.withColumn("_until", F.col("hi") + 1), "lo", "_until", SECONDS_PER_DAY, "_day")
    starts = days.select("client_id", "_day", F.greatest("lo", F.col("_day") * SECONDS_PER_DAY).alias("_at"), F.struct(
        "hi", "has_mask", "priority", "instruction_id", "rules", "routes", F.transform(F.map_entries("inject"), lambda e: F.struct(
            F.lower(e["key"]).alias("folded"), e["key"].alias("name"), e["value"].alias("value"))).alias("headers")).alias("_version"))
    together = (own.unionByName(starts, allowMissingColumns=True).repartition("client_id", "_day")
                .sortWithinPartitions("client_id", "_day", "_at", F.col("_version").isNull()))
    kinds = versions.schema
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in rows.schema.fields]
                          + [T.StructField(name, T.BooleanType()) for name in IN_FORCE_COLUMNS[:3]]
                          + [T.StructField(name, kinds[name].dataType) for name in IN_FORCE_COLUMNS[3:]])
    return together.mapInArrow(_sweep(documents, len(rows.columns), pa.map_(pa.string(), pa.string())), schema)
