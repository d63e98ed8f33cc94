"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame.  All but
the last return the columns of ``documents``.  ``run`` writes each stage's
result to the shared folder and reads it back for the next.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starboard.llm.mixing import mix_sources
from starboard.llm.ngram_join import ngram_components
from starboard.llm.packing import pack_documents
from starboard.llm.personal_data import redact_personal_data, train_spans
from starboard.llm.queries import END_ID, tokenizer_file
from starboard.llm.repetition import repetition_rules
from starboard.llm.tables import stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are very short or repeat themselves."""
    return repetition_rules(docs).filter("repetition.kept").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of near copies (five-word shingles, similarity 0.8 or more), keep the first row.

    Rows are compared, not ids: rows that share an id, or have none, stay unless
    their texts are copies.  ``docs`` must be stored or kept, so that every read
    numbers its rows alike.
    """
    rows = docs.withColumn("__row", F.monotonically_increasing_id())
    groups = ngram_components(rows.select(F.col("__row").alias("doc_id"), "text"))
    copies = groups.filter("component_id != doc_id").select(F.col("doc_id").alias("__row"))
    return rows.join(copies, "__row", "left_anti").select(*docs.columns)


def redact(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind, and count the characters anew."""
    clean = redact_personal_data(docs, train_spans(docs))
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tone down large sources and put all documents in random order."""
    return mix_sources(docs).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise all texts and pack them into sequences of 4,096 tokens."""
    return pack_documents(docs, tokenizer_file(), END_ID)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", redact),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
