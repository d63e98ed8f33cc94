"""Batch jobs against DuckDB reference SQL, on the regular and the odd tables."""

import os

import pytest

from starboard.plans import reviews as R
from starboard.plans import sql as S
from tests.conftest import data_dir
from tests.oracle import assert_same_rows

CASES = [
    (R.decode_body_job, S.DECODED_BODIES_SQL, False),
    (R.filter_arity_job, S.FOUR_FIELD_LINES_SQL, False),
    (R.split_fields_job, S.SPLIT_FIELDS_SQL, False),
    (R.hour_bucket_job, S.HOUR_BUCKETS_SQL, False),
    (R.parse_reviews_job, S.PARSED_REVIEWS_SQL, False),
    (R.hour_label_job, S.HOUR_LABELS_SQL, False),
    (R.rejected_line_quarantine_job, S.QUARANTINED_LINES_SQL, False),
    (R.parse_outcome_counts_job, S.PARSE_OUTCOMES_SQL, False),
    (R.late_arrival_profile_job, S.LATE_ARRIVALS_SQL, False),
    (R.rating_histogram_job, S.STAR_COUNTS_SQL, False),
    (R.top_five_star_job, S.TOP_FIVE_STAR_SQL, True),
    (R.dashboard_top_ratings_job, S.DASHBOARD_SQL, True),
    (R.leaderboard_report_job, S.LEADERBOARD_LINES_SQL, False),
    (R.business_hour_series_job, S.BUSIEST_BUSINESS_SERIES_SQL, True),
    (R.exact_unique_reviewers_job, S.EXACT_REVIEWERS_SQL, False),
    (R.daily_five_star_leaderboard_job, S.DAILY_FIVE_STAR_BOARD_SQL, False),
    (R.daily_rating_summary_job, S.DAILY_RATING_SUMMARY_SQL, False),
    (R.hourly_star_mix_job, S.HOURLY_STAR_MIX_SQL, False),
    (R.one_vote_ratings_job, S.ONE_VOTE_RATINGS_SQL, False),
]

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, folder, job, sql, ordered):
    tables = data_dir(folder)
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} tables")
    n = assert_same_rows(job(spark, tables), sql, tables, ordered=ordered)
    assert n > 0
