"""URL filter that treats redirecting and canonical addresses as one.

An explicit rule decides every URL it fits. URLs without a rule follow their
aliases: pages that redirect to each other or name the same canonical address
form one component, found by distributed connected components. An explicit
allow anywhere in the component keeps it, otherwise an explicit block anywhere
blocks it, otherwise it is allowed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.components import connected_components
from marketlake.llm.storage import stored


@dataclass(frozen=True)
class UrlRule:
    """Fits ``host`` and its subdomains where the URL's path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


# The site policy: which domains and language sections may enter the corpus.
SITE_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)

_AFTER_SCHEME = r"(?s)^.*?://"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """ASCII-lower-cased host with any port; empty without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, _AFTER_SCHEME + "([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Path up to the query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _AFTER_SCHEME + "[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Struct (name, verdict) of the longest rule that fits, else null."""
    fitting = [
        F.when(
            ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path),
            F.struct(F.lit(r.name).alias("name"), F.lit(r.verdict).alias("verdict")),
        )
        for r in sorted(rules, key=lambda r: (-len(r.name), r.name))
    ]
    return F.coalesce(*fitting, F.lit(None).cast("struct<name:string,verdict:string>"))


def plain_address(url: Column) -> Column:
    """The address without what never selects another page: fragment, tracking parameters, a closing slash, http or https."""
    address = F.regexp_replace(url, "#.*$", "")
    address = F.regexp_replace(address, r"(?<=[?&])(utm_[a-z]+|ref)=[^&]*(&|$)", "")
    address = F.regexp_replace(F.regexp_replace(address, "[?&]+$", ""), "/$", "")
    rest = F.regexp_replace(address, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*", "")
    return F.when(url.contains("://"), F.concat(F.lit("//"), url_host(url), rest))


def declared_links(html: Column) -> Column:
    """Every address that a page redirects to or names as canonical, as written there."""
    link = r"""(?i)<link\b(?=[^>]*\brel=["']?canonical\b)[^>]*\bhref=["']?([^"'\s>]+)"""
    refresh = r"""(?i)<meta\b(?=[^>]*\bhttp-equiv=["']?refresh\b)[^>]*\burl=["']?([^"'\s>]+)"""
    found = F.concat(F.regexp_extract_all(html, F.lit(refresh), 1), F.regexp_extract_all(html, F.lit(link), 1))
    return F.transform(found, lambda target: F.replace(target, F.lit("&amp;"), F.lit("&")))


def _without_dots(path: Column) -> Column:
    """``path``, which starts with a slash, with its ``.`` and ``..`` segments followed."""
    segments = F.split(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), "/", -1)
    step = lambda done, s: (
        F.when(s == "..", F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0)))).when(s == ".", done).otherwise(F.concat(done, F.array(s)))
    )
    followed = F.aggregate(F.slice(segments, F.lit(2), F.size(segments)), F.array().cast("array<string>"), step)
    return F.concat(F.lit("/"), F.array_join(followed, "/"))


def absolute_address(url: Column, target: Column) -> Column:
    """``target`` as a link on the page ``url``; null if it leads to no other page."""
    root = F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.regexp_replace(url_path(url), "[^/]*$", "")
    path, rest = F.regexp_extract(target, r"(?s)^([^?#]*)", 1), F.regexp_extract(target, r"(?s)^[^?#]*(.*)$", 1)
    below = F.concat(F.when(folder == "", "/").otherwise(folder), path)
    return (
        F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), F.when(target.contains("://"), target))
        .when(target.startswith("//"), F.concat(F.lit("https:"), target))
        .when(target.startswith("#") | (root == ""), None)
        .when(target.startswith("?"), F.concat(root, url_path(url), target))
        .otherwise(F.concat(root, _without_dots(F.when(target.startswith("/"), path).otherwise(below)), rest))
    )


def alias_edges(pages: DataFrame) -> DataFrame:
    """``(url, target)`` of every redirect and canonical link that the pages declare, and of each URL's plain form."""
    declared = pages.select("url", F.explode(declared_links(F.col("html"))).alias("link"))
    named = declared.select("url", absolute_address(F.col("url"), F.col("link")).alias("target")).filter("target is not null")
    named = stored(named, "declared-links")
    plain = pages.select("url").union(named.select("target")).select("url", plain_address(F.col("url")).alias("target"))
    return named.union(plain).filter("url <> target")


def judge_urls(pages: DataFrame, edges: DataFrame, rules: Sequence[UrlRule] = SITE_RULES) -> DataFrame:
    """Add host, path, rule and verdict to ``pages`` (any columns, among them ``url``).

    ``edges`` holds (url, target) pairs of equivalent addresses. A null URL or
    one without ``://`` has empty host and path, no rule and no alias, and is
    allowed. Columns of these four names are replaced.
    """
    groups = connected_components(edges, "url", "target")
    # Plain forms only tie URLs together. They have no scheme, so a "://" in them belongs to an address in their path.
    real = groups.filter(~F.col("node").startswith("//"))
    rule = longest_rule(url_host(F.col("node")), url_path(F.col("node")), rules)
    decided = real.select("component", rule["verdict"].alias("found")).filter("found is not null")
    # "allow" sorts before "block", so the smallest verdict gives allow its precedence.
    verdicts = stored(decided.groupBy("component").agg(F.min("found").alias("_alias_verdict")), "alias-verdicts")
    by_url = groups.join(verdicts, "component").select(F.col("node").alias("_node"), "_alias_verdict")
    by_url = stored(by_url, "url-verdicts")
    judged = pages.join(by_url, F.col("url") == F.col("_node"), "left")
    judged = judged.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    judged = judged.withColumn("_rule", longest_rule(F.col("host"), F.col("path"), rules))
    verdict = F.coalesce(F.col("_rule.verdict"), F.col("_alias_verdict"), F.lit("allow"))
    return judged.withColumns({"rule": F.col("_rule.name"), "verdict": verdict}).drop("_rule", "_node", "_alias_verdict")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the site policy on every crawled page: page_id, host, path, rule, verdict."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    judged = judge_urls(pages.select("page_id", "url"), alias_edges(pages), SITE_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")
