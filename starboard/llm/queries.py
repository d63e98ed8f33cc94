"""The corpus operators over the tables ``documents``, ``labels``, ``pages``, ``embeddings`` and ``benchmark``.

Each query takes (spark, tables_dir), reads whole tables and returns one row
per document, page, piece or match.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starboard.llm.language_id import identify_languages, train_languages
from starboard.llm.lexical_search import rank_documents
from starboard.llm.licenses import scan_licenses
from starboard.llm.mixing import mix_sources
from starboard.llm.ngram_join import ngram_components
from starboard.llm.packing import pack_documents
from starboard.llm.personal_data import KINDS, find_personal_data, train_spans
from starboard.llm.phrases import find_phrases
from starboard.llm.quality_model import score_quality, train_quality
from starboard.llm.repetition import repetition_rules
from starboard.llm.suffix_tree import score_texts
from starboard.llm.topk import top_products
from starboard.llm.url_rules import judge_urls

# Which parts of the web to take: the longest fitting rule decides.
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
TOKENIZER = "word_bpe_49k.json"
END_ID = 2


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def _turn(modulus: int):
    """A document's fixed place among ``modulus`` parts of the corpus."""
    return F.crc32(F.col("doc_id").cast("string")) % modulus


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus with its large sources toned down, in random order."""
    return mix_sources(table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near copies: three-word shingles, similarity 0.9."""
    return ngram_components(table(spark, tables_dir, "documents"), size=3, similarity=0.9)


def repetition_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat themselves too much to learn from."""
    judged = repetition_rules(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "repetition.*")


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses that each document names."""
    found = scan_licenses(table(spark, tables_dir, "documents"))
    exact = F.filter("spans", lambda s: s["exact"])
    starts = F.transform(exact, lambda s: s["start"])

    def labels(spans):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(exact).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(exact).alias("base_labels"),
        labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0)).alias("score"),
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address may be used."""
    rules = spark.createDataFrame(URL_RULES, "action string, host string, path string")
    pages = table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document, with a digest of the spans in strict formats."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs, train_spans(docs)).select("doc_id", "spans")
    strict = F.filter("spans", lambda s: s["strict"])

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *[F.size(F.filter("spans", lambda s: s["strict"] & (s["kind"] == k))).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(joined(strict), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth vector."""
    def scaled(x):
        y = x.cast("double") * 1024
        # Beyond 2^52 a double is whole already; NaN and infinity stay too.
        return F.when(F.abs(y) < float(1 << 52), F.floor(y).cast("double")).otherwise(y)

    rows = table(spark, tables_dir, "embeddings").select("vec_id", F.transform("embedding", scaled).alias("vector"))
    return top_products(rows.filter("vec_id % 100 = 0"), rows)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in training sequences of 4,096 tokens."""
    pieces = pack_documents(table(spark, tables_dir, "documents"), tokenizer_file(), END_ID)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's chance of good quality; a quarter of the labels is held out."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = train_quality(docs, labels.filter(_turn(4) != 2))
    return score_quality(docs, model).select(
        "doc_id",
        F.coalesce(_turn(4) == 2, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each text is under models of nine tenths of the corpus."""
    scored = score_texts(table(spark, tables_dir, "documents"), training=_turn(10) != 0)
    return scored.select(
        "doc_id",
        (~F.col("trained")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, by weighted terms."""
    return rank_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def text_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, learned from four fifths of the corpus."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = train_languages(docs.filter(_turn(5) != 0))
    return identify_languages(docs, model).select(
        "doc_id", F.coalesce(_turn(5) == 0, F.lit(False)).alias("held_out"), "lang_pred", "score"
    )


def common_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return find_phrases(table(spark, tables_dir, "documents"))
