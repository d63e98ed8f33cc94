"""Small file-system steps through the Hadoop FileSystem API, so they work
on any store the cluster can read (local, HDFS, object stores)."""

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return p.getFileSystem(conf), p, jvm


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def list_files(spark: SparkSession, path: str, suffix: str = "") -> list[str]:
    """Data files directly under ``path`` (hidden and marker files skipped)."""
    fs, p, _ = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isFile() and not name.startswith((".", "_")) and name.endswith(suffix):
            out.append(st.getPath().toString())
    return sorted(out)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p, _ = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().toString() for st in fs.listStatus(p) if st.isDirectory())


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p, _ = _fs(spark, path)
    fs.mkdirs(p)


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Atomic on HDFS and local file systems: readers see all of ``dst`` or none."""
    fs, s, jvm = _fs(spark, src)
    return bool(fs.rename(s, jvm.org.apache.hadoop.fs.Path(dst)))


def set_mtime(spark: SparkSession, path: str, mtime_ms: int) -> None:
    fs, p, _ = _fs(spark, path)
    fs.setTimes(p, mtime_ms, -1)


def delete(spark: SparkSession, path: str) -> None:
    """Remove a folder this library created itself in the same run."""
    fs, p, _ = _fs(spark, path)
    fs.delete(p, True)
