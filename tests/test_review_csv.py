"""CSV files cut into many splits, with quoted line breaks; all texts are made up."""

import csv
import os
import random

from starboard.sources.csv import csv_records, read_review_csv

COLUMNS = "review_id user_id business_id stars useful funny cool text review_date".split()


def write_csv(path, rows, end="\n"):
    with open(path, "w", newline="", encoding="utf-8") as f:
        out = csv.writer(f, lineterminator=end)
        out.writerow(COLUMNS)
        out.writerows(rows)


def made_up_reviews(n, seed=1):
    r = random.Random(seed)
    parts = ['said "hi"', "line\nbreak", "a,b", "\n\n", 'quote "\n" end', "été", "\ttab", "cr\r\nlf", "plain words"]
    return [
        (f"r{i}", f"u{i % 7}", f"b{i % 5}", float(r.randrange(1, 6)), i, 0, 1,
         " ".join(r.choice(parts) for _ in range(r.randrange(1, 40))), "2026-02-02 00:00:00")
        for i in range(n)
    ]


def test_many_tasks_read_one_file_with_quoted_line_breaks(spark, scratch):
    rows = made_up_reviews(400) + [("long", "u", "b", 1.0, 1, 1, 1, 'start "\n' + "x,\n" * 5000 + "end", "")]
    rows += made_up_reviews(50, seed=2)
    os.makedirs(scratch + "/csv")
    write_csv(scratch + "/csv/one.csv", rows)
    write_csv(scratch + "/csv/two.csv", rows[:3], end="\r\n")
    open(scratch + "/csv/none.csv", "w").close()
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        read = read_review_csv(spark, scratch + "/csv")
        assert spark.read.text(scratch + "/csv").rdd.getNumPartitions() > 20
        got = sorted(tuple(r) for r in read.fillna("").collect())
        inferred = read_review_csv(spark, scratch + "/csv/one.csv", schema=None)
        assert inferred.columns == COLUMNS and inferred.count() == len(rows)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == sorted(rows + rows[:3])


def test_a_header_alone_gives_no_rows(spark, scratch):
    write_csv(scratch + "/empty.csv", [])
    assert csv_records(spark, scratch + "/empty.csv").count() == 0
