"""SQL views published from a stream, visible to every session of the application."""

from pyspark.sql import DataFrame

GLOBAL_DB = "global_temp"


def publish_view(df: DataFrame, name: str) -> str:
    """Replace global temp view ``name``; returns its qualified name.

    A plain temp view made inside ``foreachBatch`` belongs to the stream's
    cloned session and is invisible to the caller, hence the global view.
    """
    df.createOrReplaceGlobalTempView(name)
    return f"{GLOBAL_DB}.{name}"
