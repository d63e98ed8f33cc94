"""Streams over folders of built event files: any split equals one batch,
a restart on the same checkpoint loses and repeats nothing, and per-batch
outputs are replaced on retry."""

import datetime as dt
import os
import posixpath
import random

from pyspark.sql import functions as F

from starboard import fs
from starboard.operators import idle
from starboard.operators.parse import parse_events
from starboard.operators.ratings import rating_histogram
from starboard.plans.ingest import review_feeder_job
from starboard.plans.serving import serving_view_job
from starboard.schemas import EVENT_SCHEMA, RATING_COLUMNS
from starboard.streaming.idle_state import IdleStateJob, VersionedTables, final_version, rating_state
from starboard.streaming.runner import drain, latest_per_key
from starboard.sources.events import read_event_stream
from tests.conftest import data_dir

BASE = dt.datetime(2026, 2, 2, tzinfo=dt.timezone.utc)


def made_up_events(n=400, seed=1):
    """Made-up wire lines: a few businesses, late and repeated rows, some junk."""
    rng = random.Random(seed)
    out = []
    for i in range(n):
        arrival = BASE + dt.timedelta(minutes=i * 7)
        ts = int(arrival.timestamp() * 1000) - rng.choice([0, 5000, 86_400_000 * 2])
        line = f"{ts}\t{rng.choice(['1.0', '5.0', '4.0', '5'])}\tr{rng.randrange(30)}\t{rng.choice(['Ann', 'Bob', 'Cy'])}"
        if i % 50 == 0:
            line = "junk"
        out.append((i, arrival, bytearray(line.encode())))
        if i % 40 == 0:
            out.append(out[-1])
    return out


def write_files(spark, rows, folder, pieces):
    """Write rows as ``pieces`` Parquet files with increasing modification times."""
    os.makedirs(folder, exist_ok=True)
    size = (len(rows) + pieces - 1) // pieces
    for k in range(pieces):
        part = rows[k * size:(k + 1) * size]
        if not part:
            continue
        tmp = posixpath.join(folder + "-stage", str(k))
        spark.createDataFrame(part, EVENT_SCHEMA).coalesce(1).write.parquet(tmp)
        src = fs.list_files(spark, tmp, ".parquet")[0]
        target = posixpath.join(folder, f"part-{k:03d}.parquet")
        fs.rename(spark, src, target)
        fs.set_mtime(spark, target, 1_700_000_000_000 + k * 1000)


def batch_totals(spark, rows):
    ratings = rating_histogram(parse_events(spark.createDataFrame(rows, EVENT_SCHEMA), keep=()))
    return sorted(tuple(r) for r in ratings.select(*RATING_COLUMNS).collect())


def test_idle_stream_over_files_equals_one_shot(spark, scratch):
    rows = made_up_events(seed=3)
    folder = posixpath.join(scratch, "in")
    write_files(spark, rows, folder, 4)
    ttl = 90 * 60_000
    root = posixpath.join(scratch, "state")
    job = IdleStateJob(root=root, states=[rating_state(ttl, window_ms=None)])
    drain(read_event_stream(spark, folder, 1).writeStream.foreachBatch(job), posixpath.join(scratch, "cp"))
    got = sorted(tuple(r) for r in final_version(spark, root, "ratings").select(*RATING_COLUMNS).collect())
    df = spark.createDataFrame(rows, EVENT_SCHEMA).withColumn("clock", idle.slice_clock("arrival_ts"))
    last = df.agg(F.max("clock")).first()[0]
    one = idle.advance_state(None, parse_events(df, keep=("clock",)), RATING_COLUMNS[:2], idle.STAR_COUNTS, last, ttl)
    assert got == sorted(tuple(r) for r in one.select(*RATING_COLUMNS).collect())
    assert [b for b, _, _ in job.batch_log] == [0, 1, 2, 3]
    assert VersionedTables(spark, root).versions("ratings") == [1, 2, 3]


def test_retried_batch_is_not_counted_twice(spark, scratch):
    rows = made_up_events(n=60, seed=4)
    root = posixpath.join(scratch, "state")
    job = IdleStateJob(root=root, states=[rating_state(window_ms=None)])
    batch = spark.createDataFrame(rows, EVENT_SCHEMA)
    job(batch, 0)
    job(batch, 0)
    got = sorted(tuple(r) for r in final_version(spark, root, "ratings").select(*RATING_COLUMNS).collect())
    assert got == batch_totals(spark, rows)


def test_totals_are_kept_in_hash_tables(spark):
    changes = spark.createDataFrame([("A", 0, 1, 2), ("A", 1, 3, 2)], "business string, batch_id bigint, x bigint, y bigint")
    latest = latest_per_key(changes, ["business"], ["x", "y"])
    assert [tuple(r) for r in latest.collect()] == [("A", 3, 2)]
    assert "SortAggregate" not in latest._jdf.queryExecution().sparkPlan().toString()


def test_text_stream_equals_batch_backfill(spark, scratch):
    from starboard.sources.text import read_text, read_text_stream

    folder = posixpath.join(scratch, "text")
    os.makedirs(folder)
    # Made-up wire lines with CR, CRLF, an empty line and a byte that is not UTF-8.
    chunks = [b"1\t5.0\tu\tA\nx\r\n\n", b"2\t1.0\tv\tB\rcaf\xe9\n"]
    for i, c in enumerate(chunks):
        with open(os.path.join(folder, f"f{i}.txt"), "wb") as f:
            f.write(c)
    out = posixpath.join(scratch, "sink")
    drain(read_text_stream(spark, folder).writeStream.format("parquet").option("path", out),
          posixpath.join(scratch, "cp"))
    streamed = sorted(r["value"] for r in spark.read.parquet(out).collect())
    batch = sorted(r["value"] for r in read_text(spark, folder).collect())
    assert streamed == batch == sorted(["1\t5.0\tu\tA", "x", "", "2\t1.0\tv\tB", "caf�"])


def test_a_later_cut_counts_no_event_twice(spark, scratch):
    tables = data_dir("sf0.001")
    first = serving_view_job(spark, tables, cut_ms=1_770_500_000_000, out=scratch).agg(F.sum("five_star_count")).first()[0]
    later = serving_view_job(spark, tables, cut_ms=1_771_500_000_000, out=scratch)
    fresh = serving_view_job(spark, tables, cut_ms=1_771_500_000_000)
    assert sorted(map(tuple, later.collect())) == sorted(map(tuple, fresh.collect()))
    assert first >= later.agg(F.sum("five_star_count")).first()[0]
