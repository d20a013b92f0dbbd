"""Removal of long byte strings that occur more than once in a collection of texts.

A window is a string of ``length`` bytes; a byte goes when a window that covers
it also starts anywhere else.  Windows are dealt to groups by an anchor, the run
of ``ANCHOR`` bytes in them with the smallest hash, so that equal windows always
meet.  Neighbouring windows with one anchor travel together as a stretch, and
equal stretches are counted before anything is compared.

Where the stretches of an anchor differ, suffix arrays decide: the anchor, which
they all share, becomes a single symbol between the bytes around it, the
stretches of many anchors are joined into one text, and equal windows are
neighbours in its sorted suffixes.  The arrays are built by Lyndon grouping.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maskspark.llm.suffix_sort import suffix_array
from maskspark.session import bound_batches, stage

LENGTH = 200
ANCHOR = 110
# Symbols of one suffix array, about, and stretches of one anchor that an array takes at most.
ARRAY_SYMBOLS = 150_000
MAX_STRETCHES = 5_000

_PIECE = 1 << 20
_MIX = (np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA24BAED4963EE407), np.uint64(0x9E3779B97F4A7C15))
_STRETCH = pa.struct([("anchor", pa.int64()), ("content", pa.int64()), ("at", pa.int32()), ("first", pa.int32()), ("last", pa.int32())])


def hashes(data: np.ndarray, sizes: tuple[int, ...]) -> list[np.ndarray]:
    """64-bit hashes of all runs of bytes of each size, built from runs of half the size."""
    level = (data.astype(np.uint64) + np.uint64(1)) * _MIX[2]
    level ^= level >> np.uint64(32)
    levels, width = {1: level}, 1
    while 2 * width <= max(sizes):
        level = level[:-width] * _MIX[0] + level[width:]
        level ^= level >> np.uint64(31)
        width *= 2
        levels[width] = level
    out = []
    for size in sizes:
        width = 1 << (size.bit_length() - 1)
        count, shift = len(data) - size + 1, size - width
        both = levels[width][:count] * _MIX[1] + levels[width][shift:shift + count]
        out.append(both ^ (both >> np.uint64(32)))
    return out


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of every run of ``width`` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def stretches_of(data: np.ndarray, length: int, anchor: int) -> dict[str, np.ndarray]:
    """Runs of neighbouring windows with the same anchor, for one text of ``length`` bytes or more.

    ``at`` is where the anchor starts, ``first`` and ``last`` where the windows do.
    """
    by_anchor, by_window = hashes(data, (anchor, length))
    place = np.uint64((1 << 22) - 1)
    ranked = (by_anchor & ~place) | np.arange(len(by_anchor), dtype=np.uint64)
    at = (sliding_least(ranked, length - anchor + 1) & place).astype(np.int64)
    first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
    last = np.append(first[1:], len(at)) - 1
    content = (by_window[first] * _MIX[2] + by_window[last]) ^ (last - first).astype(np.uint64)
    return {"anchor": by_anchor[at[first]].view(np.int64), "content": content.view(np.int64), "at": at[first], "first": first, "last": last}


def _stretches(length: int, anchor: int):
    @F.arrow_udf("array<struct<anchor:bigint,content:bigint,at:int,first:int,last:int>>")
    def cut(texts: pa.Array) -> pa.Array:
        parts: list[dict[str, np.ndarray]] = []
        ends = [0]
        for raw in texts.cast(pa.binary()).to_pylist():
            data = np.frombuffer(raw or b"", np.uint8)
            count = 0
            # Very long texts go in pieces that share all but one byte of a window.
            for start in range(0, max(0, len(data) - length + 1), _PIECE):
                found = stretches_of(data[start:start + _PIECE + length - 1], length, anchor)
                for name in ("at", "first", "last"):
                    found[name] = found[name] + start
                parts.append(found)
                count += len(found["first"])
            ends.append(ends[-1] + count)
        columns = [pa.array(np.concatenate([p[f.name] for p in parts]) if parts else [], f.type) for f in _STRETCH]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, fields=list(_STRETCH)))
    return cut


def repeated_windows(rows: list[tuple[int, bytes, bytes, int]], width: int) -> list[np.ndarray]:
    """For stretches given as anchor, bytes before it, bytes behind it and number of copies: which windows repeat.

    Every window has ``width`` symbols: the anchor's and the other bytes of the window.
    """
    names = {a: 257 + n for n, a in enumerate(sorted({r[0] for r in rows}))}
    text: list[int] = []
    starts, owner = [], []
    for n, (anchor, before, behind, _) in enumerate(rows):
        windows = len(before) + 1 + len(behind) - width + 1
        starts.extend(range(len(text), len(text) + windows))
        owner.extend([n] * windows)
        text.extend(b + 1 for b in before)
        text.append(names[anchor])
        text.extend(b + 1 for b in behind)
        text.append(0)
    number = np.full(len(text), -1)
    number[starts] = np.arange(len(starts))
    ranked = np.array(suffix_array(text))
    ranked = ranked[number[ranked] >= 0]
    views = np.lib.stride_tricks.sliding_window_view(np.array(text, np.int32), width)
    same = (views[ranked[1:]] == views[ranked[:-1]]).all(1)
    repeated = np.array([r[3] > 1 for r in rows])[owner]
    repeated[number[ranked[1:][same]]] = True
    repeated[number[ranked[:-1][same]]] = True
    return np.split(repeated, np.flatnonzero(np.diff(owner)) + 1)


def _compare(width: int):
    """Function for ``applyInArrow``: runs of repeated windows of each stretch, counted from its first window."""
    def compare(table: pa.Table) -> pa.Table:
        rows = sorted(zip(*(table[c].to_pylist() for c in ("anchor", "before", "behind", "n", "content"))))
        content, start, end = [], [], []
        for row, repeated in zip(rows, repeated_windows([r[:4] for r in rows], width)):
            edges = np.flatnonzero(np.diff(np.concatenate([[False], repeated, [False]]).astype(np.int8)))
            content.extend([row[4]] * (len(edges) // 2))
            start.extend(edges[::2].tolist())
            end.extend(edges[1::2].tolist())
        return pa.table({"content": pa.array(content, pa.int64()), "start": pa.array(start, pa.int32()), "end": pa.array(end, pa.int32())})
    return compare


def _compare_large(stretches: DataFrame, width: int) -> DataFrame:
    """The same for anchors with very many different stretches: their windows are spread over the cluster and counted."""
    windows = stretches.select("anchor", "content", "n", "before", "behind", F.explode(
        F.sequence(F.lit(0), F.length("before") + F.length("behind") + 1 - width)).alias("start"))
    own = F.length("before") - F.col("start")
    windows = windows.select("anchor", "content", "n", "start", own.alias("own"), F.concat(
        F.expr("substring(before, start + 1)"), F.substring("behind", F.lit(1), width - 1 - own)).alias("window"))
    counted = windows.groupBy("anchor", "own", "window").agg(F.sum("n").alias("total")).where("total > 1")
    return windows.join(counted, ["anchor", "own", "window"]).select(
        "content", "start", (F.col("start") + 1).alias("end"))


def repeated_spans(docs: DataFrame, key: str = "doc_id", text_col: str = "text", length: int = LENGTH,
                   anchor: int = ANCHOR, max_stretches: int = MAX_STRETCHES) -> DataFrame:
    """``key`` and ``spans`` for each document with repeated windows: byte ranges that windows cover, not yet merged.

    ``key`` tells documents apart.  Null texts are empty; matches never cross documents.
    """
    bound_batches(docs.sparkSession)
    width = length - anchor + 1
    texts = docs.select(F.col(key).alias("doc"), F.col(text_col).alias("text"))
    every = texts.select("doc", F.explode(_stretches(length, anchor)("text")).alias("s")).select("doc", "s.*")
    shared = (every.groupBy("anchor").agg(F.count("*").alias("n"), F.min("content").alias("low"), F.max("content").alias("high"))
              .where("n > 1").select("anchor", (F.col("low") != F.col("high")).alias("mixed")))
    seen = stage(every.join(shared, "anchor"), "stretches")

    # One document of each different stretch lends its bytes.
    different = seen.where("mixed").groupBy("anchor", "content").agg(
        F.count("*").alias("n"), F.min(F.struct("doc", "at", "first", "last")).alias("s"))
    lent = different.groupBy("s.doc").agg(F.collect_list(F.struct("anchor", "content", "n", "s.at", "s.first", "s.last")).alias("lent"))
    raw = F.col("text").cast("binary")
    bytes_ = stage(texts.join(lent, "doc").select(raw.alias("raw"), F.explode("lent").alias("l")).select(
        "l.anchor", "l.content", "l.n", F.expr("substring(raw, l.first + 1, l.at - l.first)").alias("before"),
        F.expr(f"substring(raw, l.at + {anchor} + 1, l.last + {length} - l.at - {anchor})").alias("behind")), "bytes")
    large = bytes_.groupBy("anchor").agg(F.count("*").alias("stretches")).where(F.col("stretches") > max_stretches).select("anchor")
    symbols = bytes_.agg(F.sum(F.length("before") + F.length("behind") + 2)).first()[0] or 0
    repeated = (bytes_.join(large, "anchor", "left_anti").groupBy(F.pmod("anchor", F.lit(symbols // ARRAY_SYMBOLS + 1)).alias("array"))
                .applyInArrow(_compare(width), "content bigint, start int, end int")
                .unionByName(_compare_large(bytes_.join(large, "anchor", "left_semi"), width)))

    some = seen.where("mixed").join(repeated, "content").select(
        "doc", (F.col("first") + F.col("start")).alias("start"), (F.col("first") + F.col("end") - 1 + length).alias("end"))
    whole = seen.where("not mixed").select("doc", F.col("first").alias("start"), (F.col("last") + length).alias("end"))
    return some.unionByName(whole).groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("spans")).withColumnRenamed("doc", key)


def _cutter():
    """Arrow UDF from text and spans to the bytes outside the spans and the spans merged."""
    @F.arrow_udf("struct<kept:binary,removed:array<struct<start:int,end:int>>>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for raw, listed in zip(texts.cast(pa.binary()).to_pylist(), spans.to_pylist()):
            merged: list[dict] = []
            for start, end in sorted((s["start"], s["end"]) for s in listed or ()):
                if merged and start <= merged[-1]["end"]:
                    merged[-1]["end"] = max(end, merged[-1]["end"])
                else:
                    merged.append({"start": start, "end": end})
            edges = [0, *(e for s in merged for e in (s["start"], s["end"])), len(raw or b"")]
            out.append({"kept": b"".join((raw or b"")[a:b] for a, b in zip(edges[::2], edges[1::2])), "removed": merged})
        return pa.array(out, pa.struct([("kept", pa.binary()), ("removed", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))]))
    return cut


def without_repeats(docs: DataFrame, key: str = "doc_id", text_col: str = "text", length: int = LENGTH,
                    anchor: int = ANCHOR, max_stretches: int = MAX_STRETCHES) -> DataFrame:
    """``key``, ``n_bytes``, ``kept`` and ``removed`` for every document.

    ``kept`` holds the bytes that no repeated window covers, joined; it may start
    or end inside a character.  ``removed`` lists the merged byte ranges cut out.
    """
    spans = repeated_spans(docs, key, text_col, length, anchor, max_stretches)
    joined = docs.select(key, F.col(text_col).alias("text")).join(spans, key, "left")
    return (joined.select(key, F.coalesce(F.octet_length("text"), F.lit(0)).alias("n_bytes"), _cutter()("text", "spans").alias("c"))
            .select(key, "n_bytes", "c.kept", "c.removed"))
