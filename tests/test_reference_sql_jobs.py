"""Writing, streaming and envelope jobs against DuckDB reference SQL."""

import os

import pytest
from starboard.plans import sql as S
from tests.conftest import data_dir
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stamped_source_jobs_match_reference_sql(spark, folder):
    from starboard.plans import ingest as I

    tables = data_dir(folder)
    ts = 1_770_000_123_456
    assert assert_same_rows(I.encode_lines_job(spark, tables, ts_ms=ts), S.source_lines_sql(ts), tables) > 0
    assert assert_same_rows(I.source_replay_ratings_job(spark, tables, ts_ms=ts),
                            S.source_replay_star_counts_sql(ts), tables) > 0
