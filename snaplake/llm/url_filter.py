"""Block pages by URL rules, and their aliases with them.

A rule names a host, which stands for its subdomains too, and the start of a
path; the longest rule that fits a page decides it.  Pages that no rule fits take
the decision of the pages they are aliases of: the ends of redirects and
canonical links form a graph, and a connected component with an allowed page is
allowed, else one with a blocked page is blocked, else it is allowed.

Addresses that differ only in scheme, a leading ``www.`` or ``m.``, a closing
slash, the fragment or tracking parameters are one node of that graph.  Links
relative to their page, or to the base that it names, are resolved first.

A null address, or one without ``://``, has an empty host and path, fits no rule
and is allowed.  Repeated pages each keep their row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.llm.components import components
from snaplake.llm.corpus import read, written

#: Host, start of the path, decision.
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"),
         ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
#: Parts that the pages of one host are dealt to.
HOST_PARTS = 32
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)(\?[^#]*)?"
_TRACKING = r"(?i)(?<=[?&])(utm_[a-z]+|gclid|fbclid)=[^&]*(&|$)"
_CANONICAL = r"""(?is)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>"""
_BASE = r"""(?is)<base\b[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>"""


def _part(url: Column, number: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, number), F.lit(""))


def host_of(url: Column) -> Column:
    return F.translate(_part(url, 1), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    return _part(url, 2)


def address(url: Column) -> Column:
    """One form for all spellings of an address; null without a host."""
    host = F.regexp_replace(host_of(url), r"^(www|m)\.(?=.*\.)", "")
    query = F.regexp_replace(F.regexp_replace(_part(url, 3), _TRACKING, ""), r"[?&]+$", "")
    return F.when(host != "", F.concat(host, F.regexp_replace(path_of(url), r"/+$", ""), query))


def resolve(base: Column, target: Column) -> Column:
    """The full address of a link that stands on the page ``base``."""
    site = r"^[^/?#]*://[^/?#]*"
    host, folder = F.regexp_extract(base, site, 0), F.regexp_extract(path_of(base), r"(?s)^.*/", 0)
    full = (F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
            .when(target.startswith("//"), F.concat(F.lit("http:"), target))
            .when(target.startswith("/"), F.concat(host, target))
            .when(target.startswith("?"), F.concat(host, path_of(base), target))
            .when(target.startswith("#") | (target == ""), F.concat(F.regexp_extract(base, r"^[^#]*", 0), target))
            .otherwise(F.concat(host, F.when(folder == "", "/").otherwise(folder), target)))
    steps = F.split(F.regexp_replace(path_of(full), r"/\.\.?$", "$0/"), "/")
    walked = F.aggregate(steps, F.array().cast("array<string>"), lambda kept, step: F.when(step == ".", kept)
                         .when(step == "..", F.slice(kept, 1, F.greatest(F.size(kept) - 1, F.lit(1))))
                         .otherwise(F.concat(kept, F.array(step))))
    return F.when(path_of(full).contains("/."), F.concat(
        F.regexp_extract(full, site, 0), F.array_join(walked, "/"), F.regexp_extract(full, r"(?s)[?#].*$", 0))).otherwise(full)


def page_links(pages: DataFrame) -> DataFrame:
    """``from_url`` and ``to_url`` of the canonical links and refresh redirects in ``html``."""
    canonical = F.regexp_extract(F.regexp_extract("html", _CANONICAL, 0),
                                 r"""(?i)\bhref\s*=\s*["']?([^"'\s>]+)""", 1)
    refresh = F.regexp_extract(F.regexp_extract("html", _REFRESH, 0),
                               r"""(?i)\burl\s*=\s*["']?([^"'\s>]+)""", 1)
    marked = F.col("html").rlike(r"(?i)\b(canonical|refresh)\b")
    target = F.col("target")
    base = resolve(F.col("url"), F.regexp_extract("html", _BASE, 1))
    return (pages.where(marked).select("url", base.alias("base"), F.explode(F.array(canonical, refresh)).alias("target"))
            .where(target != "")
            .select(F.col("url").alias("from_url"), resolve(F.col("base"), target).alias("to_url")))


def judge_urls(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block); ``links``
    has ``from_url`` and ``to_url``.
    """
    split = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
                         address(F.col("url")).alias("node"))
    # The rules of a host and its parents, found once for each host.
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    named = rules.select(F.col("host").alias("parent"), F.struct(
        (F.length("host") + F.length("path")).alias("length"), F.concat("host", "path").alias("rule"),
        "verdict", F.col("path").alias("start")).alias("found"))
    of_host = (split.select("host").distinct().withColumn("parent", F.explode(parents))
               .join(named, "parent").groupBy("host").agg(F.collect_set("found").alias("rules"))
               .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1)))))
    fitting = F.array_max(F.filter("rules", lambda r: F.startswith(F.col("path"), r["start"])))
    dealt = split.withColumn("part", F.pmod(F.xxhash64("page_id", "path"), F.lit(HOST_PARTS)).cast("int"))
    ruled = written(dealt.join(of_host, ["host", "part"], "left").withColumn("found", fitting)
                    .select("page_id", "host", "path", "node", F.col("found.rule").alias("rule"),
                            F.col("found.verdict").alias("ruled")), "url-filter")

    aliases = components(links.select(address(F.col("from_url")).alias("u"),
                                      address(F.col("to_url")).alias("v")), "url-filter")
    placed = (ruled.join(aliases, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    decided = (placed.where("ruled is not null").groupBy("component")
               .agg(F.min("ruled").alias("inherited")))  # allow comes before block
    return (placed.join(decided, "component", "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce("ruled", "inherited", F.lit("allow")).alias("verdict")))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge all pages by ``RULES`` and by the links that the pages themselves hold."""
    pages = read(spark, base_dir, "pages")
    rules = spark.createDataFrame(list(RULES), "host string, path string, verdict string")
    return judge_urls(pages, rules, page_links(pages))
