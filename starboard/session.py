"""Session settings and shared working folders.

Jobs that write intermediate tables, archives or stream checkpoints put them
under the folder the cluster names in ``spark.checkpoint.dir``, which every
executor can reach.  Only when that setting is absent (a local run or a
test) does ``work_root`` set one.
"""

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC times, adaptive execution for skew and
# partition coalescing.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on to an existing session."""
    for k, v in SESSION_SETTINGS.items():
        spark.conf.set(k, v)
    return spark


def build_session(master: str = "local[*]", app_name: str = "starboard", **conf) -> SparkSession:
    """A session for local runs; on a cluster pass your own builder's session."""
    b = SparkSession.builder.master(master).appName(app_name).config("spark.ui.enabled", "false")
    for k, v in {**SESSION_SETTINGS, **conf}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster, set if missing."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        # On the default file system, which all machines of a cluster share.
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        files = spark.sparkContext._jvm.org.apache.hadoop.fs.FileSystem.get(conf)
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"/tmp/starboard-{uuid.uuid4().hex[:12]}")
        root = files.makeQualified(folder).toString()
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    return os.path.join(work_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
