"""Tables stored by key: joins read matching parts together, and every row is kept."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from scorelens.plans.coverage import coverage_by_seller
from scorelens.sources.colocated import store_by_key


def _stored(spark, df, scratch, name, buckets=6):
    return store_by_key(df, f"{name}_{uuid.uuid4().hex[:8]}", f"{scratch}/{name}", "loan_identifier", buckets)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_join_of_stored_tables_shuffles_nothing(spark, scratch):
    """Loans without a key, repeated keys and keys on one side only, made up for the test."""
    key = F.when(F.col("id") % 3 != 0, F.concat(F.lit("L"), (F.col("id") % 500).cast("string")))
    loans = spark.range(3000).select(key.alias("loan_identifier"), (F.col("id") % 7).cast("string").alias("seller_name"))
    scores = spark.range(0, 900, 2).select(F.concat(F.lit("L"), F.col("id").cast("string")).alias("loan_identifier"))
    scores = scores.unionByName(scores.limit(50))
    stored = _stored(spark, loans, scratch, "loans"), _stored(spark, scores, scratch, "scores")
    assert [t.count() for t in stored] == [3000, 500]
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = stored[0].join(stored[1], "loan_identifier")
        assert "SortMergeJoin" in _plan(joined) and "Exchange" not in _plan(joined)
        assert "Exchange" in _plan(loans.join(scores, "loan_identifier"))
        assert joined.count() == loans.join(scores, "loan_identifier").count()
        found = coverage_by_seller(*stored)
        assert _plan(found).count("Exchange") == 1  # the counts per seller
        assert sorted(map(tuple, found.collect())) == sorted(map(tuple, coverage_by_seller(loans, scores).collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
