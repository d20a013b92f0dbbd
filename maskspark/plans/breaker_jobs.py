"""Breaker jobs over ``breaker_events`` and ``requests``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskspark.operators import breaker
from maskspark.sources.tables import read_table


def breaker_open_windows(spark: SparkSession, base_dir: str,
                         ttl_seconds: int = breaker.DEFAULT_TTL_SECONDS) -> DataFrame:
    """Open windows from trips alone: each trip opens for ``ttl`` seconds."""
    events = read_table(spark, base_dir, "breaker_events")
    return breaker.open_windows(events, ttl_seconds, with_resets=False)


def breaker_windows_with_reset(spark: SparkSession, base_dir: str,
                               ttl_seconds: int = breaker.DEFAULT_TTL_SECONDS) -> DataFrame:
    """Open windows where manual resets close the breaker early."""
    events = read_table(spark, base_dir, "breaker_events")
    return breaker.open_windows(events, ttl_seconds, with_resets=True).drop("reason")


def breaker_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flag requests that arrived while their client's breaker was open."""
    windows = breaker_windows_with_reset(spark, base_dir)
    requests = read_table(spark, base_dir, "requests").select("request_id", "client_id", "ts")
    return breaker.gate(requests, windows).select("request_id", "client_id", "bypassed")


def breaker_open_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seconds each client's breaker was open per UTC day."""
    return breaker.open_time_per_day(breaker_windows_with_reset(spark, base_dir))


def breaker_state_at(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Breaker state per client at ``as_of``.

    Without ``as_of`` the moment is the latest event time in the table, i.e.
    the state the breaker store would report right after the last event.
    """
    events = read_table(spark, base_dir, "breaker_events")
    if as_of is None:
        as_of = events.agg(F.max("ts")).first()[0]
    return breaker.state_at(events, as_of)


# Reference SQL (DuckDB dialect) of the window jobs with the default 60 s TTL:
# gaps and islands over the trips of each client, and for the reset variant
# over the trips between consecutive resets, cut at the next reset.
BREAKER_OPEN_WINDOWS_SQL = """
WITH t AS (
  SELECT client_id, ts, event_id, reason,
         lag(ts) OVER (PARTITION BY client_id ORDER BY ts, event_id) AS prev_ts
  FROM breaker_events WHERE kind = 'trip'),
i AS (
  SELECT *, sum(CASE WHEN prev_ts IS NULL OR ts - prev_ts > INTERVAL 60 SECOND THEN 1 ELSE 0 END)
            OVER (PARTITION BY client_id ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS island
  FROM t)
SELECT client_id, min(ts) AS window_start, max(ts) + INTERVAL 60 SECOND AS window_end, count(*) AS trips,
       first(reason ORDER BY ts DESC, event_id DESC) AS reason
FROM i GROUP BY client_id, island
"""

BREAKER_WINDOWS_WITH_RESET_SQL = """
WITH ev AS (
  SELECT client_id, ts, event_id, kind,
         sum(CASE WHEN kind = 'reset' THEN 1 ELSE 0 END) OVER (
           PARTITION BY client_id ORDER BY ts, CASE WHEN kind = 'reset' THEN 0 ELSE 1 END, event_id
           ROWS UNBOUNDED PRECEDING) AS seg
  FROM breaker_events WHERE kind IN ('trip', 'reset')),
t AS (
  SELECT client_id, seg, ts, event_id,
         lag(ts) OVER (PARTITION BY client_id, seg ORDER BY ts, event_id) AS prev_ts
  FROM ev WHERE kind = 'trip'),
i AS (
  SELECT *, sum(CASE WHEN prev_ts IS NULL OR ts - prev_ts > INTERVAL 60 SECOND THEN 1 ELSE 0 END)
            OVER (PARTITION BY client_id, seg ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS island
  FROM t),
w AS (
  SELECT client_id, seg, min(ts) AS window_start, max(ts) + INTERVAL 60 SECOND AS raw_end, count(*) AS trips
  FROM i GROUP BY client_id, seg, island),
r AS (
  SELECT client_id, seg - 1 AS seg, min(ts) AS reset_ts FROM ev WHERE kind = 'reset' GROUP BY client_id, seg)
SELECT w.client_id, w.window_start,
       CASE WHEN r.reset_ts IS NOT NULL AND r.reset_ts < w.raw_end THEN r.reset_ts ELSE w.raw_end END AS window_end,
       w.trips
FROM w LEFT JOIN r ON w.client_id = r.client_id AND w.seg = r.seg
"""

BREAKER_OPEN_TIME_SQL = """
WITH w0 AS (""" + BREAKER_WINDOWS_WITH_RESET_SQL + """),
w AS (
  SELECT client_id, CAST(window_start AT TIME ZONE 'UTC' AS TIMESTAMP) AS window_start,
         CAST(window_end AT TIME ZONE 'UTC' AS TIMESTAMP) AS window_end
  FROM w0),
d AS (
  SELECT client_id, window_start, window_end,
         unnest(generate_series(date_trunc('day', window_start),
                                date_trunc('day', window_end - INTERVAL 1 MICROSECOND),
                                INTERVAL 1 DAY)) AS day_start
  FROM w)
SELECT client_id, CAST(day_start AS DATE) AS day,
       sum(epoch_us(least(window_end, day_start + INTERVAL 1 DAY)) - epoch_us(greatest(window_start, day_start)))
         / 1e6 AS open_seconds,
       count(*) FILTER (WHERE window_start >= day_start) AS windows
FROM d GROUP BY client_id, day_start
HAVING sum(epoch_us(least(window_end, day_start + INTERVAL 1 DAY)) - epoch_us(greatest(window_start, day_start))) > 0
"""

BREAKER_GATE_SQL = """
WITH w AS (""" + BREAKER_WINDOWS_WITH_RESET_SQL + """)
SELECT r.request_id, r.client_id,
       EXISTS (SELECT 1 FROM w WHERE w.client_id = r.client_id AND w.window_start <= r.ts AND r.ts < w.window_end)
         AS bypassed
FROM requests r
"""

# State at the default moment: the latest event time of the table.
BREAKER_STATE_AT_SQL = """
WITH w AS (""" + BREAKER_WINDOWS_WITH_RESET_SQL + """),
a AS (SELECT max(ts) AS as_of FROM breaker_events),
o AS (SELECT w.client_id, w.window_start FROM w, a WHERE w.window_start <= a.as_of AND a.as_of < w.window_end),
t AS (
  SELECT o.client_id, max(e.ts) AS tripped_at, first(e.reason ORDER BY e.ts DESC, e.event_id DESC) AS reason
  FROM o JOIN breaker_events e ON e.client_id = o.client_id AND e.kind = 'trip' AND e.ts >= o.window_start, a
  WHERE e.ts <= a.as_of
  GROUP BY o.client_id)
SELECT c.client_id, CASE WHEN o.client_id IS NULL THEN 'closed' ELSE 'open' END AS state, t.tripped_at, t.reason
FROM (SELECT DISTINCT client_id FROM breaker_events) c
LEFT JOIN o ON o.client_id = c.client_id
LEFT JOIN t ON t.client_id = c.client_id
"""
