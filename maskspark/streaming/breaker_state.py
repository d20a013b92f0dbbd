"""Breaker open windows over an event stream with keyed state per client.

The rule is the batch one (:func:`maskspark.operators.breaker.open_windows`
with resets): per client, events in order of (ts, resets before trips at the
same instant, event_id); a trip opens a window for ``ttl`` seconds, a trip
within ``ttl`` of the previous trip of the window extends it, and a reset
closes an open window at the reset time.

Events may arrive out of order, so a window can grow, split or be cut by a
later micro-batch.  The state of a client keeps:

* ``carry``: the window still open where the kept events begin (start, last
  trip, trips), or nothing;
* the events at or after the watermark.

Each batch with new events refolds the kept and new events from ``carry``
and emits every window from its *boundary* on (the carried window's start,
else the first kept event), plus one marker row carrying the boundary.
Windows that start before the boundary are final.  A later emission of a
client replaces the windows of earlier ones from its own boundary on, so the
current windows are, per emission, those that start before the smallest
boundary of the later emissions (:func:`current_windows`).  Events the
watermark has passed are folded into ``carry``; when the watermark passes
the end of the carried window and no events are kept, a timer drops the
state.  The engine does not hand over events that arrive after the watermark
has passed their time.  Marker rows therefore count the events taken; clients
with fewer of them than the table of events holds are computed anew by the
batch rule.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from maskspark.functions.timecols import MICROS_PER_SECOND
from maskspark.operators.breaker import DEFAULT_TTL_SECONDS, open_windows
from maskspark.session import stage

WINDOW_SCHEMA = "client_id string, window_start long, window_end long, trips long, boundary long"
STATE_SCHEMA = ("carry_start long, carry_last long, carry_trips long, "
                "ts array<long>, ord array<int>, eid array<long>")
RESET, TRIP = 0, 1


def fold_windows(carry: tuple | None, events: list[tuple], ttl_us: int) -> tuple[list[tuple], tuple | None]:
    """Closed windows and the open one after ``events`` (sorted (ts, ord, event_id)) from ``carry``.

    Windows are (start, end, trips); the open one is (start, last trip, trips).
    """
    closed = []
    open_w = carry
    for ts, order, _ in events:
        if order == RESET:
            if open_w is not None:
                closed.append((open_w[0], min(open_w[1] + ttl_us, ts), open_w[2]))
                open_w = None
        elif open_w is not None and ts - open_w[1] <= ttl_us:
            open_w = (open_w[0], ts, open_w[2] + 1)
        else:
            if open_w is not None:
                closed.append((open_w[0], open_w[1] + ttl_us, open_w[2]))
            open_w = (ts, ts, 1)
    return closed, open_w


def _stepper(ttl_seconds: int):
    ttl_us = ttl_seconds * MICROS_PER_SECOND

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        (client_id,) = key
        new = []
        if not state.hasTimedOut:
            for pdf in batches:
                new.extend(zip(pdf["ts_us"].tolist(), pdf["ord"].tolist(), pdf["event_id"].tolist()))
        if state.exists:
            c_start, c_last, c_trips, ts, order, eid = state.get
            carry = (c_start, c_last, c_trips) if c_start is not None else None
            kept = list(zip(ts, order, eid))
        else:
            carry, kept = None, []
        events = sorted(set(kept) | set(new))
        watermark_us = state.getCurrentWatermarkMs() * 1000

        rows = []
        if new:
            # Everything from the carried window (else the first kept event) on is refolded.
            boundary = carry[0] if carry is not None else events[0][0]
            closed, open_w = fold_windows(carry, events, ttl_us)
            windows = closed + ([(open_w[0], open_w[1] + ttl_us, open_w[2])] if open_w is not None else [])
            rows = [(client_id, s, e, n, boundary) for s, e, n in windows]
            rows.append((client_id, None, None, len(new), boundary))

        # Fold away the events the watermark has passed.
        cut = 0
        while cut < len(events) and events[cut][0] < watermark_us:
            cut += 1
        _, carry = fold_windows(carry, events[:cut], ttl_us)
        rest = events[cut:]
        # No trip or reset at or after the watermark can extend or cut a window that ended before it.
        if carry is not None and carry[1] + ttl_us < watermark_us:
            carry = None
        if carry is None and not rest:
            state.remove()
        else:
            state.update((carry[0] if carry else None, carry[1] if carry else None, carry[2] if carry else None,
                          [e[0] for e in rest], [e[1] for e in rest], [e[2] for e in rest]))
            horizon = max([carry[1] if carry else 0] + [e[0] for e in rest]) + ttl_us
            state.setTimeoutTimestamp(max(horizon // 1000 + 1, state.getCurrentWatermarkMs() + 1))
        if rows:
            out = pd.DataFrame(rows, columns=["client_id", "window_start", "window_end", "trips", "boundary"])
            yield out.astype({"window_start": "Int64", "window_end": "Int64", "trips": "Int64", "boundary": "Int64"})

    return step


def stateful_windows(events: DataFrame, ttl_seconds: int = DEFAULT_TTL_SECONDS,
                     max_delay: str = "1 hour") -> DataFrame:
    """Window emissions of a streaming frame of breaker events (client_id, event_id, ts, kind)."""
    prepared = (events.where(F.col("kind").isin("trip", "reset"))
                .select("client_id", "event_id", "ts", F.unix_micros("ts").alias("ts_us"),
                        F.when(F.col("kind") == "reset", F.lit(RESET)).otherwise(F.lit(TRIP)).alias("ord"))
                .withWatermark("ts", max_delay))
    return (prepared.groupBy("client_id")
            .applyInPandasWithState(_stepper(ttl_seconds), WINDOW_SCHEMA, STATE_SCHEMA, "append",
                                    GroupStateTimeout.EventTimeTimeout))


def current_windows(emissions: DataFrame, events: DataFrame, version: str = "_batch") -> DataFrame:
    """The windows in force: each emission's windows before the smallest boundary of later emissions.

    Clients with late events get the batch rule's windows over ``events``, the table of all events so far.
    """
    taken = emissions.where(F.col("window_start").isNull()).groupBy("client_id").agg(F.sum("trips").alias("taken"))
    held = events.where(F.col("kind").isin("trip", "reset")).groupBy("client_id").agg(F.count("*").alias("held"))
    late = stage(held.join(taken, "client_id", "left").where(F.coalesce("taken", F.lit(0)) < F.col("held"))
                 .select("client_id"), "late")
    if late.isEmpty():
        return _emitted_windows(emissions, version)
    again = open_windows(events.join(late, "client_id", "left_semi"), with_resets=True)
    return _emitted_windows(emissions.join(late, "client_id", "left_anti"), version).unionByName(
        again.select("client_id", "window_start", "window_end", "trips"))


def _emitted_windows(emissions: DataFrame, version: str) -> DataFrame:
    marks = emissions.where(F.col("window_start").isNull()).select("client_id", version, "boundary")
    later = Window.partitionBy("client_id").orderBy(version).rowsBetween(1, Window.unboundedFollowing)
    marks = marks.withColumn("_next", F.min("boundary").over(later)).drop("boundary")
    wins = emissions.where(F.col("window_start").isNotNull()).join(marks, ["client_id", version])
    wins = wins.where(F.col("_next").isNull() | (F.col("window_start") < F.col("_next")))
    return wins.select("client_id", F.timestamp_micros("window_start").alias("window_start"),
                       F.timestamp_micros("window_end").alias("window_end"), F.col("trips").cast("bigint"))
