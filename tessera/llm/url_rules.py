"""Judge pages by rules on host and path, and let the aliases of a URL share a decision.

A rule fits its host and all subdomains where the path starts with the rule's path; the
longest rule wins. Rules are found by equality joins: each URL looks up the ends of its
host and the starts of its path that are as long as a rule's.

A URL without a rule takes the decision of its aliases. URLs are aliases when a redirect
or a canonical link leads from one to the other, directly or through others, or when they
differ only in scheme, a leading ``www.`` or ``m.``, tracking parameters, a closing slash
or the fragment. Connected components over these links gather the aliases.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.graph import connected_components
from tessera.session import written

#: Host, path and query of a URL; what comes before ``://`` and after ``#`` doesn't count.
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)(\?[^#]*)?"
CANONICAL_TAG = r"""(?i)<link\b[^<>]*\brel\s*=\s*["']?canonical\b[^<>]*>"""
REFRESH_TAG = r"""(?i)<meta\b[^<>]*\bhttp-equiv\s*=\s*["']?refresh\b[^<>]*>"""
HREF = r"""(?i)\bhref\s*=\s*["']?([^"'\s<>]+)"""
REFRESH_URL = r"""(?i)\burl\s*=\s*["']?([^"'\s<>]+)"""
#: Query parameters that say where a visitor comes from, not which page is meant.
TRACKING = r"(?<=[?&])(utm_[a-z]+|gclid|fbclid|ref)=[^&]*(&|$)"


def lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def url_part(url: Column, part: int) -> Column:
    """Host (1, A-Z in lower case), path (2) or query (3); empty for a null and for what isn't a URL."""
    found = F.coalesce(F.regexp_extract(url, URL_PARTS, part), F.lit(""))
    return lower_ascii(found) if part == 1 else found


def address(url: Column) -> Column:
    """What tells pages apart: ``://``, host, path and query. Empty without a host."""
    host = url_part(url, 1)
    return F.when(host != "", F.concat(F.lit("://"), host, url_part(url, 2), url_part(url, 3))).otherwise("")


def plain_form(url: Column) -> Column:
    """Equal for URLs that are known to be spellings of one page."""
    query = F.regexp_replace(F.regexp_replace(url_part(url, 3), TRACKING, ""), "[?&]$", "")
    return F.concat(F.regexp_replace(url_part(url, 1), r"^(www|m)\.", ""), F.regexp_replace(url_part(url, 2), "/$", ""), query)


def link_target(html: Column, tag: str, value: str, host: Column) -> Column:
    """The URL that the first such tag names; null without one, or if it is relative to the page's folder."""
    found = F.replace(F.regexp_extract(F.regexp_extract(html, tag, 0), value, 1), F.lit("&amp;"), F.lit("&"))
    return (F.when(found.contains("://"), found).when(found.startswith("//"), F.concat(F.lit("http:"), found))
            .when(found.startswith("/"), F.concat(F.lit("http://"), host, found)))


def fitting_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each of the ``addresses`` (``address``, ``rule``, ``verdict``); no row without one."""
    rules = (rules.select(lower_ascii(F.col("host")).alias("rule_host"), F.coalesce("path", F.lit("")).alias("rule_path"), "verdict")
             .where("rule_host <> ''").groupBy("rule_host", "rule_path").agg(F.min("verdict").alias("verdict")))
    labels = F.split("rule_host", r"\.")
    most = rules.agg(F.max(F.size(labels))).first()[0] or 1
    lengths = rules.groupBy("rule_host").agg(F.collect_set(F.length("rule_path")).alias("lengths"))
    ends = F.expr(f"transform(sequence(1, least(size(labels), {most})), k -> array_join(slice(labels, -k, k), '.'))")
    looked_up = (addresses.select("address", url_part(F.col("address"), 2).alias("path"),
                                  F.split(url_part(F.col("address"), 1), r"\.").alias("labels"))
                 .select("address", "path", F.explode(ends).alias("rule_host")).join(lengths, "rule_host")
                 .select("address", "path", "rule_host", F.explode("lengths").alias("length"))
                 .select("address", "rule_host", F.expr("left(path, length)").alias("rule_path")))
    rule = F.concat("rule_host", "rule_path")
    longest = F.max(F.struct(F.length(rule).alias("length"), rule.alias("rule"), "verdict")).alias("best")
    return (looked_up.join(rules, ["rule_host", "rule_path"]).groupBy("address").agg(longest)
            .select("address", "best.rule", "best.verdict"))


def alias_links(pages: DataFrame, redirects: DataFrame | None) -> DataFrame:
    """Pairs of addresses that lead to the same page (``address``, ``other``)."""
    declared = pages.select("address", F.explode("targets").alias("url"))
    if redirects is not None:
        declared = declared.union(redirects.select(address(F.col("url")), "target"))
    declared = declared.select("address", address(F.col("url")).alias("other"))
    known = pages.select("address").union(declared.select("address")).union(declared.select("other")).distinct()
    spelled = known.where("address <> ''").withColumn("plain", plain_form(F.col("address")))
    first = spelled.groupBy("plain").agg(F.min("address").alias("other"))
    return declared.union(spelled.join(first, "plain").select("address", "other")).where("address <> '' AND other <> '' AND address <> other")


def judge_pages(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """Which pages are allowed and which are blocked.

    ``pages`` has ``page_id``, ``url`` and ``html``; ``rules`` has ``host``, ``path`` and
    ``verdict`` (allow or block); ``redirects``, if there is a log of them, has ``url`` and
    ``target``. Returns one row per page: ``page_id``, ``host``, ``path``, ``rule`` (the
    longest that fits, as host and path; else null), ``aliases`` (known addresses of the
    page, its own included) and ``verdict``.

    A page's own rule decides. Without one, it is allowed if an alias is explicitly allowed,
    blocked if an alias is blocked, and else allowed. Of two equal rules, allow counts. A null
    URL, or one without ``://``, has no host, no rule and no alias. Repeated pages are judged
    alike, and empty tables are fine.
    """
    url, html = F.col("url"), F.col("html")
    targets = F.array_compact(F.array(link_target(html, CANONICAL_TAG, HREF, url_part(url, 1)),
                                      link_target(html, REFRESH_TAG, REFRESH_URL, url_part(url, 1))))
    found = written(pages.select("page_id", url_part(url, 1).alias("host"), url_part(url, 2).alias("path"),
                                 address(url).alias("address"), targets.alias("targets")), "page-links")
    links = written(alias_links(found, redirects).distinct(), "alias-links")
    groups = connected_components(links, "aliases").withColumnRenamed("node", "address")
    addresses = found.select("address").union(links.select("address")).union(links.select("other")).distinct()
    ruled = written(addresses.join(fitting_rules(addresses, rules), "address", "left"), "ruled-addresses")
    shared = groups.join(ruled, "address").groupBy("component").agg(
        F.min("verdict").alias("shared"), F.count("*").alias("aliases"))  # "allow" sorts before "block"
    judged = (ruled.join(groups.join(shared, "component"), "address", "left")
              .select("address", "rule", F.coalesce("aliases", F.lit(1)).alias("aliases"),
                      F.coalesce("verdict", "shared", F.lit("allow")).alias("verdict")))
    return found.join(judged, "address").select("page_id", "host", "path", "rule", "verdict", "aliases")
