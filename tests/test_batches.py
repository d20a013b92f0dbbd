"""Memory of Python workers."""

import pandas as pd
from pyspark.sql import functions as F

from maskspark.sources.tables import read_table


def test_long_texts_reach_python_in_small_batches(spark, tmp_path):
    spark.range(0, 1_500, 1, 1).select(F.repeat(F.lit("x"), 20_000).alias("raw")).write.parquet(f"{tmp_path}/envelopes.parquet")
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    texts = read_table(spark, str(tmp_path), "envelopes")

    @F.pandas_udf("long")
    def held(raw: pd.Series) -> pd.Series:
        return pd.Series([raw.str.len().sum()] * len(raw))

    assert texts.select(held("raw").alias("n")).agg(F.max("n")).first()[0] < 10_000_000
