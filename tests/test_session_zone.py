"""Arrival buckets and labels are UTC whatever the session time zone."""

import pytest

from starboard.plans import archive, reviews
from starboard.plans import sql as S
from tests.conftest import data_dir
from tests.oracle import assert_same_rows


@pytest.mark.parametrize(
    "job,sql",
    [
        (reviews.parse_outcome_counts_job, S.PARSE_OUTCOMES_SQL),
        (reviews.hour_label_job, S.HOUR_LABELS_SQL),
        (archive.sink_archive_partitioned_job, S.ARCHIVE_PARTITIONS_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_half_hour_zone_gives_utc_results(spark, job, sql):
    tables = data_dir("sf0.001")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        rows = job(spark, tables).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")

    class Rows:
        def collect(self):
            return rows

    assert assert_same_rows(Rows(), sql, tables) > 0
