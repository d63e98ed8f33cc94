"""Sketch estimates against exact counts, and plan shapes."""

import pytest
from pyspark.sql import functions as F

from starboard.plans import reviews as R
from starboard.plans import synthetic
from starboard.plans import sql as S
from tests.conftest import data_dir
from tests.oracle import duckdb_rows

TOLERANCE = 0.05


def exact_counts(tables):
    return {b: n for b, n in duckdb_rows(S.EXACT_REVIEWERS_SQL, tables)}


def assert_close(estimates: dict, exact: dict):
    assert set(estimates) == set(exact)
    for b, n in exact.items():
        assert abs(estimates[b] - n) <= TOLERANCE * n, (b, estimates[b], n)


def test_audit_errors_are_small(spark):
    rows = R.sketch_accuracy_audit_job(spark, data_dir("sf0.01")).collect()
    assert rows and max(r["rel_error"] for r in rows) <= TOLERANCE
    assert {r["business"]: r["exact_reviewers"] for r in rows} == exact_counts(data_dir("sf0.01"))


def test_per_batch_sketches(spark):
    tables = data_dir("sf0.01")
    got = R.reviewer_sketch_job(spark, tables)
    exact = R.load_reviews(spark, tables, keep=("arrival_ts",)).groupBy(
        F.to_date("arrival_ts").alias("batch_date"), "business"
    ).agg(F.count_distinct("reviewer").alias("n"))
    joined = got.join(exact, ["batch_date", "business"], "full_outer").collect()
    for r in joined:
        assert r["unique_reviewers"] is not None and r["n"] is not None
        assert abs(r["unique_reviewers"] - r["n"]) <= TOLERANCE * r["n"]


def test_top_unique_reviewers_rule(spark):
    tables = data_dir("sf0.01")
    top = R.top_unique_reviewers_job(spark, tables).collect()
    exact = exact_counts(tables)
    assert len(top) == 3
    smallest = min(exact[r["business"]] for r in top)
    left_out = [n for b, n in exact.items() if b not in {r["business"] for r in top}]
    assert all(n <= 1.1 * smallest for n in left_out)


def test_running_estimates_follow_exact_running_counts(spark):
    tables = data_dir("sf0.001")
    got = {r["event_seq"]: r["unique_reviewers"] for r in R.running_unique_reviewers_job(spark, tables).collect()}
    rows = sorted((r["event_seq"], r["business"], r["reviewer"]) for r in R.load_reviews(spark, tables).collect())
    seen = {}
    for seq, b, rv in rows:
        seen.setdefault(b, set()).add(rv)
        assert abs(got[seq] - len(seen[b])) <= TOLERANCE * len(seen[b])


def test_synthetic_leaderboards_match_generated_rows(spark):
    tables = data_dir("sf0.01")
    boards = synthetic.synthetic_leaderboards_job(spark, tables, start_ms=0, seed=1).collect()
    rows = synthetic.generate_reviews_job(spark, tables, start_ms=0, seed=1)
    five = (
        rows.withColumn("timestamp_hour", F.col("ts_ms") - F.col("ts_ms") % 3600000)
        .groupBy("business", "timestamp_hour")
        .agg(F.count_if(F.col("stars") == "5.0").alias("v"))
        .orderBy(F.desc("v"), "business", "timestamp_hour")
        .limit(3)
        .collect()
    )
    got = sorted((r["rank"], r["business"], r["timestamp_hour"], r["value"]) for r in boards if r["board"] == "five_star")
    assert got == [(i + 1, r["business"], r["timestamp_hour"], r["v"]) for i, r in enumerate(five)]
    exact = {r["business"]: r["n"] for r in rows.groupBy("business").agg(F.count_distinct("reviewer").alias("n")).collect()}
    reach = [r for r in boards if r["board"] == "unique_reviewers"]
    assert len(reach) == 3
    for r in reach:
        assert abs(r["value"] - exact[r["business"]]) <= TOLERANCE * exact[r["business"]]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [R.rating_histogram_job, R.top_five_star_job, R.dashboard_top_ratings_job, R.unique_reviewers_job,
     R.running_unique_reviewers_job, R.parse_outcome_counts_job, R.late_arrival_profile_job],
    ids=lambda j: j.__name__,
)
def test_plans_stay_in_the_jvm(spark, job):
    text = plan_text(job(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert node not in text


def test_top_k_is_take_ordered(spark):
    for job in (R.top_five_star_job, R.dashboard_top_ratings_job, R.top_unique_reviewers_job):
        assert "TakeOrderedAndProject" in plan_text(job(spark, data_dir("sf0.001")))


def test_star_counts_scan_only_the_body(spark):
    text = plan_text(R.rating_histogram_job(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<body:binary>" in text


def test_sampling_and_exact_distinct_plans(spark):
    from starboard.plans import ingest

    assert "TakeOrderedAndProject" in plan_text(ingest.sample_reviews_job(spark, data_dir("sf0.001")))
    text = plan_text(R.exact_unique_reviewers_job(spark, data_dir("sf0.001")))
    # Distinct counting is split into a (business, reviewer) aggregation and a
    # per-business count, each with its own exchange.
    assert text.count("HashAggregate") >= 4 and text.count("Exchange hashpartitioning") >= 2
