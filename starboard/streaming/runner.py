"""Start, drain and read back streaming queries."""

import posixpath
import threading
import uuid
from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery, StreamingQueryListener

from starboard import fs

# Keeps state on the executors' disks instead of in their heaps.
ROCKS_DB = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
}
# For state that grows with the input: a batch stores only what it changed,
# and all stores of an executor share one bounded piece of memory.
GROWING_STATE = ROCKS_DB | {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# A stream keeps the parts of its state for good, even if it starts before most executors do.
LEAST_STATE_PARTS = 8


def growing_state(spark: SparkSession) -> dict[str, str]:
    """Settings to start a stream whose state grows with the input.

    Every batch writes checkpoint files for each part of the state.  So the
    state has a part for each core, not for each shuffle partition: those grow
    in number with the data, and the files would take longer than the counting.
    """
    cores = max(spark.sparkContext.defaultParallelism, LEAST_STATE_PARTS)
    parts = min(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return GROWING_STATE | {"spark.sql.shuffle.partitions": str(parts)}


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    """Set ``settings`` for a while; a streaming query keeps those it started with."""
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def start(writer: DataStreamWriter, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Start a query with its checkpoint.  ``trigger`` None drains what is
    available and stops (``availableNow``); else a processing-time interval
    such as '8 seconds'."""
    w = writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if trigger is None else w.trigger(processingTime=trigger)
    return w.start()


def drain(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Run a query over everything available now and wait for it to finish."""
    q = start(writer, checkpoint)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


class _AfterBatch(StreamingQueryListener):
    """Passes on each progress report of the query called ``name``."""

    def __init__(self, name: str, on_batch: Callable):
        self.name, self.on_batch = name, on_batch
        self.run = self.error = None
        self.ended = threading.Event()

    def onQueryStarted(self, event) -> None:
        if event.name == self.name:
            self.run = event.runId

    def onQueryProgress(self, event) -> None:
        if event.progress.name == self.name and self.error is None:
            try:
                self.on_batch(event.progress)
            except Exception as error:
                self.error = error

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        if event.runId == self.run:
            self.ended.set()


def start_reported(spark: SparkSession, writer: DataStreamWriter, checkpoint: str, on_batch: Callable,
                   trigger: str | None = None) -> StreamingQuery:
    """Start a query and call ``on_batch`` with Spark's progress report (batch
    id, observed metrics) once each batch is done and its state committed.

    Without ``trigger`` this returns when all batches are done and reported,
    and raises what the query or ``on_batch`` raised.
    """
    listener = _AfterBatch(f"reported-{uuid.uuid4().hex[:12]}", on_batch)
    spark.streams.addListener(listener)
    query = start(writer.queryName(listener.name), checkpoint, trigger)
    if trigger is None:
        try:
            query.awaitTermination()
            listener.ended.wait()
        finally:
            spark.streams.removeListener(listener)
        if listener.error is not None:
            raise listener.error
    return query


def batch_path(root: str, batch_id: int) -> str:
    return posixpath.join(root, f"batch_id={batch_id}")


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's output to its own folder, replacing any earlier
    attempt of the same batch id, so a retried batch is never counted twice."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """All batch folders under ``root`` with their ``batch_id`` column."""
    if not fs.list_dirs(spark, root):
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(root)


def latest_per_key(changelog: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Each key's row from its latest batch in an update-mode changelog."""
    # One number at a time can be kept in a hash table; a struct would need a sort.
    return changelog.groupBy(*keys).agg(*[F.max_by(c, F.col("batch_id")).alias(c) for c in values])
