import re

from starboard.llm.licenses import NOTICES, PHRASES, scan_licenses
from tests.llm.conftest import prose


def test_phrases_and_notices(spark):
    texts = [
        None, "", "MIT License. The mit-license; mit licensee", "GNU General Public\nLicense v3, general public license",
        prose(3, 50) + " Licensed under the Apache License, Version 2.0. " + prose(4, 50),
        "Licensed under CC BY-NC 4.0.", "Licensed under the new Apache License, Version 2.0", prose(5, 40), "mit", "İmit license",
        "mit license " * 500, prose(5, 40),
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, label string")
    out = {r["doc_id"]: r for r in scan_licenses(docs).collect()}
    assert len(out) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        want = sorted(
            (label, k, k + len(p.split())) for label, p in PHRASES for k in range(len(words)) if words[k : k + len(p.split())] == p.split()
        )
        assert out[i]["n_words"] == len(words)
        assert [(s["label"], s["start"], s["end"]) for s in out[i]["spans"] if s["exact"]] == want
    labels = [{s["label"] for s in out[i]["spans"]} for i in range(len(texts))]
    assert labels[5] == {"cc-by-nc"} and labels[6] == {"apache"} and labels[7] == set()
    assert not any(s["exact"] for s in out[5]["spans"])


def test_notices_with_one_word_changed_added_or_lost(spark):
    """Any word but those that tell the licenses apart."""
    telling, rows = {"mit", "apache", "general", "mozilla", "nc", "sa", "nd"}, []
    for label, notice in NOTICES:
        words = notice.split()
        for k, word in enumerate(words):
            rows.append((label, " ".join([*words[:k], "other", *words[k:]])))
            if word not in telling:
                rows += [(label, " ".join([*words[:k], *new, *words[k + 1 :]])) for new in (["other"], [])]
    others = ["subject to the terms of the eclipse public license v 2 0", "licensed under the eclipse license version 2 0"]
    rows += [("", text) for text in others] + [("apache", "subject to the terms of the apache license v 2 0")]
    docs = spark.createDataFrame([(i, f"here it is {text} and more") for i, (_, text) in enumerate(rows)], "doc_id int, text string")
    found = {r["doc_id"]: ",".join(sorted({s["label"] for s in r["spans"]})) for r in scan_licenses(docs).collect()}
    assert [(text, found[i]) for i, (label, text) in enumerate(rows) if found[i] != label] == []


def test_licenses_by_name_identifier_and_wording(spark):
    cases = {
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
        "accompanying documentation covered by this license (the \"Software\") to use, reproduce, display": "boost",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of the Font Software, to use, study, "
        "copy, merge, embed, modify, redistribute, and sell modified and unmodified copies": "ofl",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction": "mit",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": "isc",
        "Mozilla Public License Version 2.0": "mpl",
        "Creative Commons Attribution 4.0": "cc-by",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International": "cc-by-nc-sa",
        "the library is MIT licensed": "mit",
        "SPDX-License-Identifier: BSD-3-Clause": "bsd",
        "SPDX-License-Identifier: CC-BY-SA-4.0": "cc-by-sa",
        "GNU Lesser General Public License": "gpl,lgpl",
        "a license for the open road, licensed to the public; the BSD 3 or the clause": "",
    }
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id int, text string")
    found = {r["doc_id"]: ",".join(sorted({s["label"] for s in r["spans"]})) for r in scan_licenses(docs).collect()}
    assert {text: found[i] for i, text in enumerate(cases)} == cases


def test_odd_rows(odd_documents):
    assert scan_licenses(odd_documents).count() == odd_documents.count()
    assert scan_licenses(odd_documents.limit(0)).count() == 0
