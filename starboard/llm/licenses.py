"""License notices in running text, found by diagonal voting."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Runs of digits, a-z and anything that is not ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases whose every exact occurrence counts, and their labels.
PHRASES = [
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
]

# Notices that may be quoted with small changes, and their labels.
NOTICES = [
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("apache", "licensed under the apache license version 2 0"),
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by", "licensed under cc by 4 0"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("cc-by-nd", "licensed under cc by nd 4 0"),
    ("cc-by-nc-sa", "licensed under cc by nc sa 4 0"),
    ("cc-by-nc-nd", "licensed under cc by nc nd 4 0"),
    ("mpl", "subject to the terms of the mozilla public license v 2 0"),
    ("boost", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("ofl", "permission is hereby granted free of charge to any person obtaining a copy of the font software to use study copy merge embed modify redistribute and sell"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
]

# Names under which licenses are cited.
TITLES = [
    ("mit", "mit licensed"),
    ("mit", "expat license"),
    ("apache", "licensed under apache 2 0"),
    ("apache", "apache software license"),
    ("gpl", "gnu gpl"),
    ("lgpl", "lesser general public license"),
    ("agpl", "affero general public license"),
    ("bsd", "bsd license"),
    ("bsd", "bsd licensed"),
    ("bsd", "bsd 2 clause"),
    ("bsd", "bsd 3 clause"),
    ("mpl", "mozilla public license"),
    ("boost", "boost software license"),
    ("ofl", "open font license"),
    ("isc", "isc license"),
    ("zlib", "zlib license"),
    ("unlicense", "the unlicense"),
    ("cc0", "creative commons zero"),
    ("cc0", "cc0 1 0"),
]

# Words of SPDX license identifiers, up to where versions differ.
SPDX = [
    ("mit", "mit"),
    ("apache", "apache"),
    ("gpl", "gpl"),
    ("lgpl", "lgpl"),
    ("agpl", "agpl"),
    ("bsd", "bsd"),
    ("mpl", "mpl"),
    ("boost", "bsl"),
    ("ofl", "ofl"),
    ("isc", "isc"),
    ("zlib", "zlib"),
    ("unlicense", "unlicense"),
    ("cc0", "cc0"),
]
TITLES += [(label, f"license identifier {name}") for label, name in SPDX]

# Creative Commons licenses by their clauses, spelled out in one word or two.
CLAUSES = {
    "cc-by": ["attribution"],
    "cc-by-nc": ["attribution noncommercial", "attribution non commercial"],
    "cc-by-sa": ["attribution sharealike", "attribution share alike"],
    "cc-by-nd": ["attribution noderivatives", "attribution no derivatives", "attribution noderivs"],
    "cc-by-nc-sa": ["attribution noncommercial sharealike", "attribution non commercial share alike"],
    "cc-by-nc-nd": ["attribution noncommercial noderivatives", "attribution non commercial no derivatives"],
}
TITLES += [
    (label, f"creative commons {clause} {end}")
    for label, clauses in CLAUSES.items()
    for clause in clauses
    for end in ["4 0", "3 0", "international", "license"]
]
TITLES += [(label, f"license identifier {label.replace('-', ' ')} {version}") for label in CLAUSES for version in (3, 4)]

# Words that a changed notice must still hold, as other licenses have the same wording around them.
NAMES = {"apache": "apache", "gpl": "general", "mpl": "mozilla"}


def scan_licenses(
    docs: DataFrame,
    phrases: list[tuple[str, str]] = PHRASES,
    notices: list[tuple[str, str]] = NOTICES,
    titles: list[tuple[str, str]] = TITLES,
    names: dict[str, str] = NAMES,
    gram: int = 2,
    min_share: float = 0.6,
    max_shift: int = 2,
) -> DataFrame:
    """Find license phrases and notices in every text.

    All runs of ``gram`` words are hashed and joined to the same runs of the
    templates.  Hits of one copy of a template lie on one diagonal (place in
    the text less place in the template).  Diagonals up to ``max_shift`` apart
    are merged, as added or lost words shift them, and a span is accepted when
    ``min_share`` of the template's runs are found in it, one with the label's
    word in ``names`` among them.  Phrases and titles must be found whole.  A
    notice or title gives way to a span of another label that overlaps it and has
    a higher share, or the same share of a longer template.

    Returns one row for each row of ``docs`` (``doc_id``, ``text``): ``doc_id``,
    ``n_words`` and ``spans``, an array of (label, start, end, share, exact)
    in word places, ``exact`` marking whole phrases.  Null and empty texts have
    no words and an empty array.  Rows with the same id and text get the same
    spans; an id may be null.  Other columns are not read.
    """
    spark = docs.sparkSession
    kinds = [(phrases, True, True), (notices, False, False), (titles, False, True)]
    every = [(label, text.split(), exact, whole) for found, exact, whole in kinds for label, text in found]
    listed = [(k, *template) for k, template in enumerate(every)]
    if any(len(words) < gram for _, words, _, _ in every):
        raise ValueError(f"a template has fewer than {gram} words")

    def hashed(words: str):
        """Hashes of all runs of ``gram`` words in an array column."""
        runs = F.transform(F.col(words), lambda w, i: F.xxhash64(w, *[F.get(F.col(words), i + k) for k in range(1, gram)]))
        return F.slice(runs, 1, F.greatest(F.size(words) - (gram - 1), F.lit(0)))

    templates = spark.createDataFrame(listed, "template int, label string, words array<string>, exact boolean, whole boolean")
    grams = templates.select("template", "label", "words", F.posexplode(hashed("words")).alias("at", "gram"))
    named = F.lit(True)
    for label, name in names.items():
        named = F.when(F.col("label") == label, F.array_contains(F.slice("words", F.col("at") + 1, gram), name)).otherwise(named)
    grams = grams.select("template", "at", "gram", named.alias("named"))

    words = F.filter(F.split(F.lower(F.coalesce("text", F.lit(""))), BETWEEN_WORDS), lambda w: w != "")
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), words.alias("words"))
    # A null run in front of each text never finds a template, so every text keeps a row.
    placed = F.posexplode(F.concat(F.array(F.lit(None).cast("long")), hashed("words")))
    runs = texts.select("doc_id", "text_key", F.size("words").alias("n_words"), placed.alias("place", "gram"))
    hits = runs.join(F.broadcast(grams), "gram", "left").filter("place = 0 or template is not null")

    key = ["doc_id", "text_key", "n_words"]
    diagonals = hits.groupBy(*key, "template", (F.col("place") - 1 - F.col("at")).alias("diagonal")).agg(
        F.count("*").alias("votes"), F.min("place").alias("first"), F.max("place").alias("last"), F.max("named").alias("named")
    )
    text = Window.partitionBy(*key)
    by_diagonal = Window.partitionBy(*key, "template").orderBy("diagonal")
    new = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(by_diagonal) > max_shift, F.lit(True))
    info = F.broadcast(templates.select("template", "label", "exact", "whole", (F.size("words") - (gram - 1)).alias("runs")))
    # Equal rows vote together; the row in front counts them.
    counted = diagonals.withColumn("copies", F.max(F.when(F.col("template").isNull(), F.col("votes"))).over(text))
    merged = (
        counted.join(info, "template", "left")
        .withColumn("cluster", F.sum(F.when(F.col("whole") | new, 1).otherwise(0)).over(by_diagonal))
        .groupBy(*key, "copies", "template", "label", "exact", "whole", "runs", "cluster")
        .agg(
            (F.sum("votes") / F.col("copies")).alias("votes"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.max("named").alias("named"),
        )
        .withColumn("share", F.least(F.col("votes") / F.col("runs"), F.lit(1.0)))
    )
    # A notice's words must also stand close together.
    near = F.col("last") - F.col("first") < F.col("runs") + max_shift * gram
    accepted = F.when(F.col("whole"), F.col("share") == 1.0).otherwise((F.col("share") >= min_share) & near & F.col("named"))
    # Spans that overlap begin no further apart than the longest is wide.
    width = max(len(words) for _, words, _, _ in every) + max_shift * gram
    around = Window.partitionBy(*key).orderBy("first").rangeBetween(-width, width)
    rivals = F.collect_list(F.when(F.col("accepted"), F.struct("label", "first", "last", "share", "runs"))).over(around)
    better = F.exists(
        "rivals",
        lambda r: (r["label"] != F.col("label"))
        & (r["first"] < F.col("last") + gram)
        & (F.col("first") < r["last"] + gram)
        & ((r["share"] > F.col("share")) | ((r["share"] == F.col("share")) & (r["runs"] > F.col("runs")))),
    )
    judged = merged.withColumn("accepted", accepted).withColumn("rivals", rivals)
    span = F.struct(
        "label",
        (F.col("first") - 1).cast("long").alias("start"),
        (F.col("last") - 1 + gram).cast("long").alias("end"),
        "share",
        "exact",
    )
    return (
        judged.groupBy(*key, "copies")
        .agg(F.sort_array(F.collect_list(F.when(F.col("accepted") & (F.col("exact") | ~better), span))).alias("spans"))
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
        .select("doc_id", F.col("n_words").cast("long").alias("n_words"), "spans")
    )
