"""The latency report against exact ranks. All latencies are made up for the test."""

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta

from maskspark.plans import latency_jobs


def rank_error(values, found, percentile=0.95):
    """How far the ranks of ``found`` are from the wanted one, as a share of all values."""
    want = math.ceil(percentile * len(values))
    ranks = [i for i, v in enumerate(sorted(values), 1) if v == found]
    return min(abs(r - want) for r in ranks) / len(values)


def test_merged_sketches_keep_ranks_within_one_percent(spark):
    draw = random.Random(8)
    rows = [(draw.choice("AAAB"), datetime(2026, 3, 4) + timedelta(hours=draw.randint(0, 71)), "pii_mask",
             draw.choice([None, math.nan, 1.0, *[round(draw.lognormvariate(0, 1), 4) for _ in range(20)]])) for _ in range(60_000)]
    rows += [("C", datetime(2026, 3, 4), "pii_mask", None)]
    table = spark.createDataFrame(rows, "client_id string, ts timestamp, instruction_type string, latency_ms double")
    sketches = latency_jobs.latency_sketches(table)
    by_day, by_client = defaultdict(list), defaultdict(list)
    for client, ts, _, ms in rows:
        by_day[client, ts.date()].append(ms)
        by_client[client].append(ms)
    for keys, groups in ((["client_id", "day"], by_day), (["client_id"], by_client)):
        got = latency_jobs.merged_latency(sketches, keys).collect()
        assert len(got) == len(groups)
        for r in got:
            mine = groups[(r.client_id, r.day) if "day" in keys else r.client_id]
            timed = [ms for ms in mine if ms is not None and not math.isnan(ms)]
            assert (r.processed, r.timed, r.over_target) == (len(mine), len(timed), sum(ms >= 1 for ms in timed))
            assert r.p95_ms is None if not timed else rank_error(timed, r.p95_ms) < 0.01
