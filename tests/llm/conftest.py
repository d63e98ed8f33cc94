import random

import pytest

from tests.conftest import data_dir

WORDS = "sun moon Tree river stone cloud bird leaf rain snow wind fire été straße".split()
DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint, n bigint, row string, spans int"


def prose(seed: int, words: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + str(r.randrange(400)) for _ in range(words))


def edited(text: str, places: int, seed: int) -> str:
    words, r = text.split(" "), random.Random(seed)
    for _ in range(places):
        words[r.randrange(len(words))] = f"new{r.randrange(10**9)}"
    return " ".join(words)


def odd_texts() -> list:
    """Texts made up for the tests: usual ones, near copies and extremes."""
    long = prose(1, 300)
    return [
        None, "", "  \n\t ", "one", "One two", "one two THREE", "one two three", "same words again", "same words again",
        *[prose(s, 20 + 10 * s) for s in range(2, 12)],
        *[edited(long, s % 5, s) for s in range(12)],
        long.upper(), long, long + "\n" + long,
        "x" * 30_000, prose(99, 6000), "a b " * 2000, "line one here\nline one here\n\nother line\nline one here",
        "émile\u00a0x \u2028 ok\x1cfine \x00 null",
    ]


@pytest.fixture(scope="session")
def documents(spark):
    """Rows with every odd text, null and repeated ids, and columns with clashing names."""
    texts = odd_texts()
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, len(t or ""), i, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


@pytest.fixture(scope="session")
def odd_documents(documents):
    """The same with a repeated row and null ids."""
    again = documents.filter("doc_id in (5, 12)")
    return documents.union(again).union(again.selectExpr("cast(null as bigint)", *documents.columns[1:]))


@pytest.fixture(scope="session")
def smallest():
    """The folder of the smallest tables."""
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def small():
    return data_dir("sf0.01")
