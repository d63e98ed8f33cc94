import re

from starboard.llm.queries import URL_RULES
from starboard.llm.url_rules import judge_urls

URLS = [
    None, "", "no scheme.org/", "http://example.org/es/1", "https://a.Example.ORG/es/x?y=/de/", "http://example.org/es", "http://example.org",
    "http://example.org?x=1", "http://x.example.org/en/12#top", "http://example.org/en/2", "http://badexample.org/en/1", "ftp://shop.com/de/", "http://a.com/fr/x",
    "http://com/fr/", "http://a.com/de", "http://a.net/de/", "http://a..org/", "http://example.org:80/es/", "http://a.org/x://b.com/de/", "http:///es/", "http://a.org/é/\nb",
    # Made-up URLs of 200 KB, one with as many host labels as fit.
    "http://" + "a." * 100_000 + "example.org/es/", "http://a.org/" + "es/" * 70_000,
]


def expected(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), h + p, a) for a, h, p in URL_RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, max(fits)[1], max(fits)[2]) if fits else (host, path, None, "allow")


def test_verdicts(spark):
    rules = spark.createDataFrame(URL_RULES, "action string, host string, path string")
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(URLS * 2)], "page_id bigint, url string, rule string")
    out = judge_urls(pages, rules).collect()
    assert len(out) == len(URLS) * 2
    for r in out:
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == expected(URLS[r["page_id"] % len(URLS)])
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert judge_urls(pages, rules.limit(0)).filter("verdict != 'allow'").count() == 0
