"""Allow and block rules on hosts and path prefixes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Hex digits of a digest that the join compares first.
SHORT_DIGEST = 8


def url_parts(url):
    """(host, path) columns of a URL column.

    The host lies between the first ``://`` and the next ``/``, ``?``, ``#`` or
    the end, with A-Z lower-cased; the path goes on to ``?``, ``#`` or the end.
    Both are empty for null and for text without ``://``.
    """
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(host, upper, lower), F.lit("")), F.coalesce(path, F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """All rows of ``pages`` with columns ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``action`` (allow or block), ``host`` and ``path``.  A rule
    fits its host and all subdomains if the URL's path starts with the rule's.
    The longest fitting rule wins, then the one with the longer host, then
    block.  ``rule`` is the winner's host and path, or null, when ``verdict`` is
    ``default``.

    Each different host and path is expanded once into its host suffixes and
    path prefixes.  They meet the rules on the first digits of a digest, and
    the whole digest must agree.  A null URL has an empty host and path and fits
    no rule.  The time for a URL grows with its length.  Columns of these four names are replaced; repeated rows stay.
    """
    host, path = url_parts(F.col(url))
    parts = pages.withColumns({"host": host, "path": path}).drop("rule", "verdict")

    keyed = rules.select(
        "action", F.lower("host").alias("rule_host"), F.col("path").alias("rule_path")
    ).filter("rule_host != '' and rule_path is not null").withColumn("rule", F.concat("rule_host", "rule_path"))
    keyed = keyed.withColumn("digest", F.sha2("rule", 256)).withColumn("short", F.substring("digest", 1, SHORT_DIGEST))
    # Hosts and paths are only cut at lengths that some rule has.
    sizes = keyed.agg(
        F.collect_set(F.size(F.split("rule_host", r"\."))).alias("labels"), F.collect_set(F.length("rule_path")).alias("paths")
    ).first()

    def lengths(found: list[int], most) -> Column:
        return F.filter(F.array(*[F.lit(n) for n in sorted(found)]).cast("array<int>"), lambda n: n <= most)

    labels = F.split("host", r"\.")
    suffixes = F.transform(lengths(sizes["labels"], F.size(labels)), lambda n: F.array_join(F.slice(labels, -n, n), "."))
    cuts = lengths(sizes["paths"], F.length("path"))
    expressions = (
        parts.select("host", "path").distinct()
        .withColumn("suffix", F.explode(suffixes))
        .withColumn("cut", F.explode(cuts))
        .select("host", "path", F.sha2(F.concat("suffix", F.col("path").substr(F.lit(1), F.col("cut"))), 256).alias("found"))
        .withColumn("short", F.substring("found", 1, SHORT_DIGEST))
    )
    rank = F.struct(F.length("rule"), F.length("rule_host"), F.col("action"), "rule")
    decided = (
        expressions.join(keyed, "short").filter("found = digest")
        .groupBy("host", "path")
        .agg(F.max_by(F.struct("rule", "action"), rank).alias("winner"))
    )
    return parts.join(decided, ["host", "path"], "left").select(
        *parts.columns, F.col("winner.rule").alias("rule"), F.coalesce("winner.action", F.lit(default)).alias("verdict")
    )
