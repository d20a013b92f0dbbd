"""The instruction store made of changes, against a dictionary. All instructions are made up for the test."""

import os
import random
from datetime import datetime, timedelta

import pytest

from maskspark.operators import change_store

SCHEMA = "client_id string, instruction_id string, received_at timestamp, inst struct<body:string>, versions long"
T0 = datetime(2026, 3, 4)


def held(spark, path, **options):
    return {(r.client_id, r.instruction_id): (r.inst.body, r.versions) for r in change_store.read_store(spark, path, **options).collect()}


@pytest.mark.parametrize("fold_sets", [3, 100])
def test_store_equals_a_dictionary(spark, tmp_path, monkeypatch, fold_sets):
    monkeypatch.setattr(change_store, "FOLD_SETS", fold_sets)
    draw, path, want = random.Random(9), str(tmp_path / "store"), {}
    for batch in range(14):
        keys = draw.sample([(c, i) for c in "ABC" for i in "xyz"], 3)
        if batch % 5 == 4:
            change_store.delete_keys(spark.createDataFrame(keys, "client_id string, instruction_id string"), path)
            for key in keys:
                want.pop(key, None)
            continue
        rows = [(*key, T0 + timedelta(seconds=draw.randint(0, 30)), (f"{batch}",), draw.randint(1, 3)) for key in keys]
        restated = batch % 7 == 6
        for _ in range(1 + batch % 2):
            change_store.write_changes(spark.createDataFrame(rows, SCHEMA), path, batch, restated)
        for client, iid, at, inst, versions in rows:
            before = want.get((client, iid))
            if before is None or restated:
                want[client, iid] = (at, inst[0], versions)
            else:
                want[client, iid] = (*max(before[:2], (at, inst[0]), key=lambda x: (x[0], int(x[1]))), before[2] + versions)
        assert held(spark, path) == {k: v[1:] for k, v in want.items()}, batch
    assert len(change_store.change_sets(spark, path)) == (14 if fold_sets == 100 else 4)


def test_a_batch_writes_only_the_buckets_of_its_clients(spark, tmp_path):
    path = str(tmp_path / "store")
    change_store.write_changes(spark.createDataFrame([(f"client-{n}", "i", T0, ("old",), 1) for n in range(300)], SCHEMA), path, 0)
    change_store.write_changes(spark.createDataFrame([("client-7", "i", T0, ("new",), 1)], SCHEMA), path, 1)
    first, second = [[d for d in os.listdir(f"{path}/{s.name}") if d.startswith("bucket=")] for s in change_store.change_sets(spark, path)]
    assert len(first) > 50 and len(second) == 1
    mine = held(spark, path, buckets=[int(second[0][7:])])
    assert mine["client-7", "i"] == ("new", 2) and len(mine) < 30 and len(held(spark, path)) == 300
