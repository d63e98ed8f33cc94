"""Write the review dump as CSV that ``read_review_csv`` reads back."""

from pyspark.sql import DataFrame

from starboard.sources.csv import CSV_OPTIONS


def write_review_csv(df: DataFrame, path: str) -> None:
    """CSV with a header; fields quoted where needed, NULL as an empty field.
    Leading and trailing spaces are kept (Spark trims them by default)."""
    (
        df.write.mode("error")
        .options(**{k: v for k, v in CSV_OPTIONS.items() if k != "multiLine"})
        .option("header", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", "")
        .csv(path)
    )
