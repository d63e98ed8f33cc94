"""Odd collector payloads and spellings of business names, all made up for the tests."""
from starboard.operators.names import merged_spellings, ratings_by_merged_name
from starboard.plans.ingest import land_events, posted_events
from starboard.schemas import STAR_COUNT_COLUMNS

PAYLOADS = [
    ('[{"body":"a"},7,null,"x",[1],{"headers":{"content-type":"t","k":1,"k":2}},{"body":"b\\t"}]',
     [("a", None), (None, None), (None, None), (None, None), (None, None), (None, "t"), ("b\t", None)]),
    (' [{"headers":5,"body":"q"}]\n', [("q", None)]),
    ("[]", []),
    ("", []),
    (None, []),
    ('{"body":"a"}', []),
    ('[{"body":"a"}', []),
    ('[{"body":"a"}] junk', []),
    ('[{"body":"a"}],[{"body":"b"}]', []),
    ('[{"body":"a"}]],[[2]', []),
    ('[{"body":"a"}],"b":[1]', []),
    ("[{'body':'a'}]", []),
    ('["{\\"body\\":\\"no object\\"}",{"body":"a"}]', [(None, None), ("a", None)]),
    ('[{"body":"a"}] , 0', []),
]


def posts(spark):
    rows = [(i, p) for i, (p, _) in enumerate(PAYLOADS)]
    return spark.createDataFrame(rows, "post_id bigint, payload string")


def test_landed_events_are_numbered_once_each(spark, scratch):
    received = posts(spark).selectExpr("*", "timestamp_millis(post_id) AS received_ts")
    landed = spark.read.parquet(land_events(received, scratch + "/events"))
    assert landed.select("event_seq").distinct().count() == landed.count() == posted_events(received).count() == 10
    assert landed.filter("body IS NULL").count() == 0


def test_spellings_merge_by_case_space_and_unicode_form(spark):
    names = [("Café  Roma", 2), ("CAFÉ roma ", 5), ("Cafe Roma", 1), ("STRASSE", 3), ("Straße", 3), ("", 1)]
    counted = spark.createDataFrame([(n, c, 0, 0, 0, 0, c) for n, c in names],
                                    ["business", "reviews", *STAR_COUNT_COLUMNS])
    spellings = merged_spellings(counted)
    assert {r["spelling"] for r in spellings.collect()} == {n for n, _ in names}
    merged = {r["business"]: (r["spellings"], r["reviews"], r["five_star_count"])
              for r in ratings_by_merged_name(spellings).collect()}
    assert merged == {"CAFÉ roma ": (2, 7, 7), "Cafe Roma": (1, 1, 1), "STRASSE": (2, 6, 6), "": (1, 1, 1)}
