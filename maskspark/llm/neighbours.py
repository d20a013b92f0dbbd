"""Approximate nearest neighbours by cosine with an adaptive dimension scan.

Vectors are scaled to length one, rotated at random and dealt to lists by their
nearest centroid.  A query probes the nearest lists.  Within a list the rotated
vectors are read in column blocks: after ``d`` of ``D`` dimensions, the partial
distance times ``D / d`` estimates the whole one, and a candidate is abandoned
as soon as a hypothesis test says that it cannot be among the nearest.  The
survivors are scored exactly on the original vectors.

Equal vectors are one candidate and one query, whatever their number.  Large
lists are split into blocks of bounded size.  Centroids are fitted on a bounded
sample, which also sets how many lists to probe for the wanted recall.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from maskspark.session import bound_batches, stage

# Vectors that the centroids are fitted on, at most, and those of them that measure the recall.
FIT_ROWS = 20_000
MEASURED = 256
RECALL = 0.98
LIST_ROWS = 256
MAX_LISTS = 2_048
# Rows of a block of a list, and queries that meet it at once.
BLOCK_ROWS = 20_000
COLUMNS = 16
# Width of the test: larger values abandon fewer candidates wrongly.
CAUTION = 2.1


def scaled(rows: np.ndarray) -> np.ndarray:
    """Rows as double-precision vectors of length one."""
    rows = rows.astype(np.float64)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


class ListIndex:
    """Rotation, centroids of the lists and the number of lists to probe."""

    def __init__(self, sample: np.ndarray, n_rows: int, k: int, recall: float = RECALL, seed: int = 3):
        draw = np.random.default_rng(seed)
        width = sample.shape[1]
        self.rotation = np.linalg.qr(draw.normal(size=(width, width)))[0]
        points = scaled(sample) @ self.rotation
        n_lists = int(np.clip(n_rows // LIST_ROWS, 1, min(MAX_LISTS, max(1, len(points) // 8))))
        self.centroids = points[draw.choice(len(points), n_lists, replace=False)]
        for _ in range(12 if n_lists > 1 else 0):
            own = self.order(points)[:, 0]
            sums = np.zeros_like(self.centroids)
            np.add.at(sums, own, points)
            size = np.linalg.norm(sums, axis=1, keepdims=True)
            self.centroids = np.where(size > 0, sums / np.maximum(size, 1e-12), self.centroids)
        self.probes = self.needed(points, draw, k, recall)

    def order(self, points: np.ndarray) -> np.ndarray:
        """Lists by their distance from each point, nearest first."""
        return np.argsort(-(points @ self.centroids.T), axis=1, kind="stable")

    def needed(self, points: np.ndarray, draw: np.random.Generator, k: int, recall: float) -> int:
        """Probes that find the wanted share of the true neighbours within the sample."""
        tried = draw.choice(len(points), min(MEASURED, len(points)), replace=False)
        near = points[tried] @ points.T
        near[np.arange(len(tried)), tried] = -2
        best = np.argsort(-near, axis=1)[:, :k]
        rank = np.argsort(self.order(points[tried]), axis=1)
        own = self.order(points)[:, 0]
        return int(np.quantile(np.take_along_axis(rank, own[best], 1), recall, method="higher")) + 1


def scan_list(queries: np.ndarray, rows: np.ndarray, k: int, columns: int = COLUMNS,
              caution: float = CAUTION) -> list[np.ndarray]:
    """For each rotated query the numbers of the rows that pass all tests, at least the ``k`` nearest found."""
    width = rows.shape[1]
    blocks = [np.ascontiguousarray(rows[:, a:a + columns].T) for a in range(0, width, columns)]
    found = []
    for query in queries:
        left = np.arange(len(rows))
        part = np.zeros(len(rows))
        limit = np.inf
        for b, block in enumerate(blocks):
            seen = min(width, (b + 1) * columns)
            part = part + ((block[:, left] - query[b * columns:seen, None]) ** 2).sum(0)
            if seen == width or len(left) <= k:
                continue
            if limit == np.inf:
                # The first block's nearest give the distance that others have to beat.
                first = left[np.argpartition(part, k - 1)[:k]]
                limit = ((rows[first] - query) ** 2).sum(1).max() + 1e-9
            stay = part * (width / seen) <= limit * (1 + caution / np.sqrt(seen)) ** 2
            left, part = left[stay], part[stay]
        if len(left) > k:
            left = left[part <= np.partition(part, k - 1)[k - 1] + 1e-9]
        found.append(left)
    return found


def _scan(index, k: int):
    """Function for cogrouped Arrow tables: the queries and the candidates that meet in one block."""
    def scan(asked: pa.Table, held: pa.Table) -> pa.Table:
        out: list[list] = [[], [], []]
        if len(asked) and len(held):
            width = len(index.value.rotation)
            plain = [t["vector"].combine_chunks().flatten().to_numpy().reshape(-1, width) for t in (asked, held)]
            unit = [scaled(p) for p in plain]
            ids = held["rep"].to_numpy()
            for n, rows in enumerate(scan_list(unit[0] @ index.value.rotation, unit[1] @ index.value.rotation, k)):
                out[0].append(np.full(len(rows), asked["rep"][n].as_py()))
                out[1].append(ids[rows])
                out[2].append(np.clip(unit[1][rows] @ unit[0][n], -1, 1))
        parts = [np.concatenate(x) if x else np.empty(0) for x in out]
        return pa.table({"query_rep": pa.array(parts[0].astype(np.int64)), "rep": pa.array(parts[1].astype(np.int64)),
                         "score": pa.array(parts[2].astype(np.float64))})
    return scan


def _usable(vector: Column) -> Column:
    """Whether a vector has a direction: finite components only, one of them not zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector_col: str = "embedding",
            recall: float = RECALL) -> DataFrame:
    """The ``k`` nearest other rows found for each query: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    The score is the cosine in double precision; ties go to the smaller key.
    Vectors that are null, zero or hold null or non-finite components take no
    part.  Only vectors of the same length have a cosine, so each length is
    searched on its own.
    """
    spark = vectors.sparkSession
    bound_batches(spark)
    rows = stage(vectors.select(F.col(key).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                                is_query.alias("asks")).where(_usable(F.col("vector"))), "vectors")
    # A table holds vectors of one model or a few, each with its own length.
    widths = rows.groupBy(F.size("vector").alias("width")).agg(F.bool_or("asks").alias("asked")).where("asked").orderBy("width").collect()
    found = [_nearest_of_one_length(rows.where(F.size("vector") == w["width"]), k, recall) for w in widths]
    return reduce(DataFrame.unionByName, found, spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double"))


def _nearest_of_one_length(rows: DataFrame, k: int, recall: float) -> DataFrame:
    spark = rows.sparkSession
    # Of equal vectors only the k + 1 smallest keys can be among the nearest of any query.
    copies = (rows.withColumn("nth", F.row_number().over(Window.partitionBy("vector").orderBy("id"))).where(F.col("nth") <= k + 1)
              .groupBy("vector").agg(F.min("id").alias("rep"), F.collect_list("id").alias("ids")))
    copies = stage(copies, "distinct")
    n_distinct = copies.count()
    grain = 1 << 20
    share = F.pmod(F.xxhash64("rep"), F.lit(grain)) < max(1, int(grain * min(1.0, FIT_ROWS / n_distinct)))
    sample = copies.where(share if n_distinct > FIT_ROWS else F.lit(True)).select("vector").toArrow()["vector"].combine_chunks()
    index = ListIndex(sample.flatten().to_numpy().reshape(len(sample), -1), n_distinct, k, recall)
    shared = spark.sparkContext.broadcast(index)

    def lists(count: int) -> Column:
        @F.arrow_udf("array<int>")
        def near(vector: pa.Array) -> pa.Array:
            points = scaled(vector.flatten().to_numpy().reshape(len(vector), -1)) @ shared.value.rotation
            return pa.array(list(shared.value.order(points)[:, :count].astype(np.int32)), pa.list_(pa.int32()))
        return near("vector")

    held = stage(copies.select("rep", "vector", lists(1)[0].alias("list")), "lists")
    # One small row per list; their number is bounded by MAX_LISTS.
    sizes = F.broadcast(held.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("n_blocks")))
    held = held.join(sizes, "list").withColumn("block", F.pmod(F.xxhash64("rep"), "n_blocks").cast("int"))
    asks = rows.where("asks").select("id", "vector").join(copies.select("vector", "rep"), "vector").select("id", "rep")
    asks = stage(asks, "queries")
    # A query whose lists hold few rows goes on to the next lists: every query finds k rows where there are k.
    probes = min(len(index.centroids), index.probes + k)
    asked = (copies.join(asks.select("rep").distinct(), "rep", "left_semi").select("rep", "vector", F.explode(lists(probes)).alias("list"))
             .join(sizes, "list").select("rep", "vector", "list", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("block")))
    met = asked.groupBy("list", "block").cogroup(held.select("rep", "vector", "list", "block").groupBy("list", "block")).applyInArrow(
        _scan(shared, k + 1), "query_rep bigint, rep bigint, score double")
    # The k + 1 best texts of each query hold the k best keys besides its own.
    top = (met.withColumn("nth", F.row_number().over(Window.partitionBy("query_rep").orderBy(F.desc("score"), "rep")))
           .where(F.col("nth") <= k + 1))
    found = top.join(copies.select("rep", "ids"), "rep").select("query_rep", "score", F.explode("ids").alias("vec_id"))
    ranked = (asks.join(found, F.col("rep") == F.col("query_rep")).where(F.col("id") != F.col("vec_id"))
              .withColumn("rank", F.row_number().over(Window.partitionBy("id").orderBy(F.desc("score"), "vec_id"))))
    return ranked.where(F.col("rank") <= k).select(F.col("id").alias("query_id"), "rank", "vec_id", "score")
