"""Review-stream analytics on Spark.

Business reviews travel as tab-separated wire lines ``ts_ms, stars, reviewer,
business``.  This package ingests them from collector events, JSON envelopes,
text files and CSV dumps, archives raw bodies by arrival time, counts star
ratings per business and hour, estimates distinct reviewers with mergeable
HyperLogLog sketches, and publishes leaderboards and SQL views.  Every step is
a ``DataFrame -> DataFrame`` function, so batch jobs and Structured Streaming
share the same logic.
"""

__all__ = ["functions", "operators", "sources", "sinks", "streaming", "plans"]
