import pytest
from pyspark.sql import functions as F

from starboard.llm.language_id import identify_languages, train_languages
from starboard.llm.queries import text_languages


def test_held_out_documents_get_their_language(spark, small):
    found = text_languages(spark, small)
    assert found.columns == ["doc_id", "held_out", "lang_pred", "score"]
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "lang")
    held = found.join(docs, "doc_id").filter("held_out and lang is not null and lang_pred != 'und'")
    right, n = held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 100 and right > 0.95
    assert found.filter("score between 0 and 1").count() == docs.count()
    assert found.filter(F.col("held_out") != (F.crc32(F.col("doc_id").cast("string")) % 5 == 0)).count() == 0


@pytest.fixture(scope="module")
def greetings(spark):
    lines = {"en": "the good house and the water", "de": "das gute haus und das wasser", "fr": "la bonne maison et l'eau"}
    rows = [(i, f"{text} {i}", lang) for i, (lang, text) in enumerate(list(lines.items()) * 20)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string")


def test_texts_without_letters_are_unknown(spark, greetings):
    model = train_languages(greetings)
    texts = [None, "", "12 34 !?", "— … 7", "THE GOOD HOUSE", "das haus", "la maison " * 20_000, "ß"]
    docs = spark.createDataFrame([(i, t, 1.5) for i, t in enumerate(texts)], "n int, text string, score double")
    found = {r.n: r for r in identify_languages(docs, model).collect()}
    assert [found[i].lang_pred for i in range(7)] == ["und"] * 4 + ["en", "de", "fr"]
    assert [found[i].score for i in range(4)] == [0.0] * 4
    assert found[7].lang_pred in model.languages


def test_one_language_or_none(spark, greetings):
    texts = spark.createDataFrame([("any text",), (None,)], "text string")
    only = train_languages(greetings.filter("lang = 'fr'"))
    assert [r.lang_pred for r in identify_languages(texts, only).collect()] == ["fr", "und"]
    none = train_languages(greetings.withColumn("lang", F.lit(None).cast("string")))
    assert {r.lang_pred for r in identify_languages(texts, none).collect()} == {"und"}
