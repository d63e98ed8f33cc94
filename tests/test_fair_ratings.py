"""Fair ratings against a dense solution of the same equations."""

import collections

import numpy as np
import pytest

from starboard.operators.fairness import fair_ratings
from starboard.plans.reviews import fair_ratings_job
from starboard.plans.sql import PARSED_REVIEWS_CTE
from tests.conftest import data_dir
from tests.oracle import duckdb_rows

VOTES_SQL = f"""WITH {PARSED_REVIEWS_CTE}
SELECT any_value(business), any_value(reviewer), any_value(stars)::DOUBLE FROM reviews
WHERE stars IN ('1.0', '2.0', '3.0', '4.0', '5.0') GROUP BY event_seq"""


def solved(votes):
    """(votes, mean stars, fair stars) of each business, from one least-squares system."""
    businesses = {b: i for i, b in enumerate(sorted({v[0] for v in votes}))}
    reviewers = {r: i for i, r in enumerate(sorted({v[1] for v in votes}))}
    b = np.array([businesses[v[0]] for v in votes])
    r = np.array([reviewers[v[1]] for v in votes])
    stars = np.array([v[2] for v in votes])
    met = np.zeros((len(businesses), len(reviewers)))
    np.add.at(met, (b, r), 1)
    extra = stars - stars.mean()
    # Reviewer offsets are eliminated, as there may be many.
    share = met / (met.sum(axis=0) + 1)
    left = np.diag(met.sum(axis=1) + 1) - share @ met.T
    right = np.bincount(b, extra, len(businesses)) - share @ np.bincount(r, extra, len(reviewers))
    fair = stars.mean() + np.linalg.solve(left, right)
    given = collections.defaultdict(list)
    for business, _, s in votes:
        given[business].append(s)
    return {name: (len(given[name]), np.mean(given[name]), fair[i]) for name, i in businesses.items()}


def assert_solved(result, votes):
    got = {r["business"]: (r["votes"], r["mean_stars"], r["fair_stars"]) for r in result.collect()}
    want = solved(votes)
    assert got.keys() == want.keys()
    for name, values in want.items():
        assert got[name] == pytest.approx(values, abs=1e-8), name


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_equals_dense_solution(spark, folder):
    tables = data_dir(folder)
    assert_solved(fair_ratings_job(spark, tables), duckdb_rows(VOTES_SQL, tables))


def test_strict_reviewer_and_small_inputs(spark):
    schema = "business string, reviewer string, stars double"
    # Made-up votes: a strict reviewer is the only one who rates business c.
    votes = [("a", "strict", 2.0), ("a", "kind", 5.0), ("a", "kind", 5.0), ("b", "strict", 1.0), ("b", "kind", 4.0), ("c", "strict", 2.0)]
    fair = fair_ratings(spark.createDataFrame(votes, schema))
    assert_solved(fair, votes)
    c = fair.filter("business = 'c'").first()
    assert c["fair_stars"] > c["mean_stars"]
    assert_solved(fair_ratings(spark.createDataFrame([("a", "", 3.0)], schema)), [("a", "", 3.0)])
    assert fair_ratings(spark.createDataFrame([], schema)).count() == 0
