"""User functions callable from SQL, grouped user code, and partition layout."""

import pandas as pd
from pyspark.sql import functions as F

from eventlens.operators import layout


def test_layout_helpers(spark):
    df = spark.range(100)
    assert layout.resize(df, 5).rdd.getNumPartitions() == 5
    assert layout.resize(df.repartition(8), 2, shuffle=False).rdd.getNumPartitions() == 2
    ruled = layout.partition_by(df, 2, rule=F.when(F.col("id") == 7, 0).otherwise(1))
    parts = {r.id: r.partition for r in layout.partition_profile(ruled).collect()}
    assert parts[7] == 0 and all(p == 1 for i, p in parts.items() if i != 7)
    assert sum(r.rows for r in layout.partition_sizes(layout.partition_by(df, 4, ["id"])).collect()) == 100
    kept = layout.materialize(df.withColumn("x", F.col("id") * 2), durable=True)
    assert kept.count() == 100 and "LogicalRDD" in kept._jdf.queryExecution().analyzed().toString()
