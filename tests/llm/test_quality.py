"""The quality ranking on texts of known kinds. All texts are made up for the tests."""

import random

import numpy as np
from pyspark.sql import functions as F

from maskspark.llm import jobs, quality

WORDS = ["amber", "birch", "of", "the", "cedar", "a", "delta", "ember", "is", "fjord"]


def prose(draw):
    return "\n".join(" ".join(draw.choice(WORDS) for _ in range(draw.randint(4, 12))).capitalize() + "." for _ in range(draw.randint(1, 9)))


def junk(draw):
    return draw.choice([lambda t: t.upper().replace(" ", "!! "), lambda t: t.replace(" ", " | "), lambda t: t.replace(" ", "%%% "),
                        lambda t: (t.split("\n")[0] + "\n") * 30])(prose(draw))


def test_ranks_texts_it_has_not_seen(spark):
    draw = random.Random(5)
    rows = [(i, junk(draw), 0) if i % 4 == 0 else (i, prose(draw), 1) for i in range(600)]
    table = spark.createDataFrame([*rows[:400], (900, None, None), (901, "x", None)], "doc_id int, text string, quality int")
    model = quality.train(table)
    unseen = spark.createDataFrame([*rows[400:], (902, None, 0), (903, "", 0), (904, " \n", 0)], "doc_id int, text string, score int")
    got = unseen.select("doc_id", F.col("score").alias("label"), quality.quality(F.col("text"), model, spark).alias("found")).collect()
    scores = {r.doc_id: r.found for r in got}
    assert all(0 <= s <= 1 for s in scores.values()) and scores[902] == scores[903] == scores[904]
    known = [(r.label, r.found) for r in got if r.doc_id < 900]
    assert np.mean([(s >= quality.ACCEPT_AT) == label for label, s in known]) > 0.95
    good, bad = ([s for label, s in known if label == k] for k in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.98


def test_every_labelled_text_counts(spark, monkeypatch):
    """More labelled texts than one task fits weights on: groups of about 50."""
    monkeypatch.setattr(quality, "GROUP_ROWS", 50)
    draw = random.Random(2)
    rows = [(i, junk(draw) if i % 3 == 0 else prose(draw), int(i % 3 > 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id int, text string, quality int")
    model = quality.train(table)
    found = table.select("quality", quality.quality(F.col("text"), model, spark).alias("score")).collect()
    assert np.mean([(r.score >= quality.ACCEPT_AT) == r.quality for r in found]) > 0.95


def test_pair_fit_prefers_the_winning_bin():
    bins = np.array([[0, 1], [0, 0], [1, 1], [1, 0]] * 5)
    weights = quality.fit_pairs(bins, bins[:, 0] == 1, 2)
    assert weights[0, 1] - weights[0, 0] > 1 and abs(weights[1, 1] - weights[1, 0]) < 0.2


def test_one_label_gives_one_score(spark):
    table = spark.createDataFrame([(1, "a b", 1), (2, "C!", 1)], "doc_id int, text string, quality int")
    for rows in (table, table.limit(0)):
        model = quality.train(rows)
        assert table.select(quality.quality(F.col("text"), model, spark)).distinct().count() == 1


def test_held_out_documents_of_the_whole_table(spark, data_root):
    base_dir = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").where("quality is not null")
    rows = jobs.document_quality(spark, base_dir).join(labels, "doc_id").where("held_out").collect()
    assert len(rows) > 50 and np.mean([r.predicted == r.quality for r in rows]) > 0.95
