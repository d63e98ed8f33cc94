"""One star-count view over a recounted past and a live stream."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starboard.operators.parse import parse_events
from starboard.operators.ratings import rating_histogram
from starboard.plans.reviews import events_path, load_events
from starboard.schemas import RATING_COLUMNS, RATING_KEY, STAR_COUNT_COLUMNS
from starboard.session import new_work_dir
from starboard.sinks.views import publish_view
from starboard.sources.events import read_event_stream
from starboard.streaming.aggregates import stream_rating_totals

DAY_MS = 86_400_000


def serving_view_job(spark: SparkSession, tables_dir: str, cut_ms: int | None = None, out: str | None = None,
                     view: str = "served_ratings") -> DataFrame:
    """Star counts per business and hour from two views split at ``cut_ms``
    (epoch ms of arrival; by default the start of the latest UTC arrival day).

    Events before the cut are recounted in a batch, redelivered ones once;
    later ones are counted by a stream as they come.  Every event falls on one
    side.  The sum is published as the global view ``view``; a run with a later
    cut replaces it.  Each cut has its own live counts and checkpoint under
    ``out``, so that no count from an earlier cut stays.
    """
    out = out or new_work_dir(spark, "serving")
    events = load_events(spark, tables_dir)
    arrival = F.unix_micros("arrival_ts")
    if cut_ms is None:
        latest = events.agg(F.max(F.unix_millis("arrival_ts"))).first()[0] or 0
        cut_ms = latest // DAY_MS * DAY_MS
    cut = F.lit(cut_ms * 1000)

    closed = events.filter(arrival < cut).dropDuplicates(["event_seq"])
    rating_histogram(parse_events(closed, keep=())).write.mode("overwrite").parquet(posixpath.join(out, "batch"))
    live = stream_rating_totals(spark, read_event_stream(spark, events_path(tables_dir)).filter(arrival >= cut),
                                posixpath.join(out, f"live-{cut_ms}"), posixpath.join(out, f"checkpoint-{cut_ms}"))

    both = spark.read.parquet(posixpath.join(out, "batch")).select(*RATING_COLUMNS).unionByName(live)
    served = both.groupBy(*RATING_KEY).agg(*[F.sum(c).alias(c) for c in STAR_COUNT_COLUMNS])
    publish_view(served, view)
    return served
