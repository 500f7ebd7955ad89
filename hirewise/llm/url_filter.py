"""Allow and block pages by address, also where a blocked page has other addresses.

Rules name a host and a path. Pages that redirect or declare a canonical link to
one another are one page under several names, as are addresses that differ only
in scheme, tracking parameters or the like. Such names form connected
components, and what a rule says of one name holds for those that no rule fits.
Built from DataFrame functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirewise.llm.components import connected_components
from hirewise.llm.tables import saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
CANONICAL = r"""(?i)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>"""
REFRESH = r"""(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>"""
HREF = r"""(?i)\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH_URL = r"""(?i)\bcontent\s*=\s*["']?[^"'>]*?\burl\s*=\s*["']?([^"'\s>]+)"""
TRACKING = r"(?i)(?<=[?&])(?:utm_[a-z]+|ref|fbclid|gclid)=[^&]*&?"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def plain_address(url: Column) -> Column:
    """The address without what does not change the page.

    That is the scheme, ``www.`` or ``m.``, a fragment, tracking parameters and
    a closing slash.
    """
    query = F.regexp_replace(F.regexp_extract(url, r"://[^?#]*(\?[^#]*)", 1), TRACKING, "")
    host = F.regexp_replace(url_host(url), r"^(?:www|m)\.", "")
    return F.concat(host, F.rtrim(url_path(url), F.lit("/")), F.rtrim(query, F.lit("?&")))


def _without_dots(path: Column) -> Column:
    """A path that begins with ``/`` or is empty, with its ``.`` and ``..`` steps taken."""
    steps = F.aggregate(
        F.split(path, "/"),
        F.array().cast("array<string>"),
        lambda kept, step: F.when(step == "..", F.slice(kept, 1, F.greatest(F.size(kept) - 1, F.lit(1))))
        .when(step == ".", kept).otherwise(F.concat(kept, F.array(step))),
    )
    return F.concat(F.array_join(steps, "/"), F.when(path.rlike(r"/\.\.?$"), "/").otherwise(""))


def full_address(link: Column, url: Column) -> Column:
    """What ``link`` on the page ``url`` leads to; NULL if that is no other page."""
    path = F.regexp_extract(link, r"^[^?#]*", 0)
    folder = F.concat(F.lit("/"), F.regexp_extract(url_path(url), r"^/(.*/)", 1))
    whole = F.when(path == "", url_path(url)).when(path.startswith("/"), path).otherwise(F.concat(folder, path))
    return (
        F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), link)
        .when(link.startswith("//"), F.concat(F.lit("http:"), link))
        .when(link.rlike(r"^(?:#|[A-Za-z][A-Za-z0-9+.-]*:)") | ~url.contains("://"), None)
        .otherwise(F.concat(F.lit("http://"), url_host(url), _without_dots(whole), F.regexp_extract(link, r"[?#].*", 0)))
    )


def link_targets(html: Column, url: Column) -> Column:
    """All redirects and canonical links of a page as full addresses."""

    def values(tag: str, part: str) -> Column:
        return F.transform(F.regexp_extract_all(html, F.lit(tag), F.lit(0)), lambda t: F.regexp_extract(t, part, 1))

    found = F.concat(values(REFRESH, REFRESH_URL), values(CANONICAL, HREF))
    links = F.transform(F.filter(found, lambda link: link != ""), lambda link: F.replace(link, F.lit("&amp;"), F.lit("&")))
    return F.array_compact(F.transform(links, lambda link: full_address(link, url)))


def fitting_rule(url: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule (verdict, host, path) that fits, as a struct (``rule``, ``verdict``); else NULL.

    A rule fits its host and all subdomains where the path starts with its own.
    Of equally long rules the one listed first counts.
    """
    host, path = F.concat(F.lit("."), url_host(url)), url_path(url)
    fitted = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule_host, rule_path in sorted(reversed(rules), key=lambda r: len(r[1] + r[2])):
        fits = host.endswith(f".{rule_host}") & path.startswith(rule_path)
        said = F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))
        fitted = F.when(fits, said).otherwise(fitted)
    return fitted


def judge_urls(
    pages: DataFrame, rules: list[tuple[str, str, str]], key: str = "page_id", url: str = "url", html: str = "html"
) -> DataFrame:
    """Judge every address in ``pages`` by ``rules``, a short list of (``allow`` or ``block``, host, path).

    Returns (``key``, ``url``, ``host``, ``path``, ``rule``, ``verdict``, ``inherited``),
    one row per row of ``pages``. Where a rule fits, its verdict holds. Else the
    page takes the verdict of its other names: allowed if a rule allows any of
    them, blocked if a rule blocks any, and otherwise allowed. Links to pages
    outside the table count as names too.

    A NULL address, or one without ``://``, has no host, no path and no other
    names, and is allowed. Repeated rows come back repeated. No pages give no rows.
    """
    read = pages.select(F.col(key).alias("id"), F.col(url).alias("url"), link_targets(F.col(html), F.col(url)).alias("links"))
    named = saved(
        read.select(
            "id", "url", "links",
            fitting_rule(F.col("url"), rules).alias("fit"),
            F.when(F.col("url").contains("://"), F.xxhash64(plain_address(F.col("url")))).alias("name"),
        ),
        "addresses",
    )
    linked = named.select(F.col("name").alias("source"), F.explode("links").alias("link")).select(
        "source", F.xxhash64(plain_address(F.col("link"))).alias("name"),
        fitting_rule(F.col("link"), rules)["verdict"].alias("verdict"),
    )
    roots = connected_components(linked.where("source <> name").select(F.col("source").alias("a"), F.col("name").alias("b")))
    said = (
        named.select("name", F.col("fit.verdict").alias("verdict")).union(linked.drop("source")).where("name IS NOT NULL")
        .groupBy("name").agg(*[F.max(F.coalesce(F.col("verdict") == v, F.lit(False))).alias(v) for v in ("allow", "block")])
    )
    rooted = saved(
        said.join(roots.withColumnRenamed("node", "name"), "name", "left")
        .withColumn("root", F.coalesce("root", "name")), "names",
    )
    classes = saved(
        rooted.groupBy("root").agg(F.max("allow").alias("allow"), F.max("block").alias("block")), "classes"
    )
    verdicts = saved(
        rooted.select("name", "root").join(classes, "root")
        .select("name", F.when(F.col("block") & ~F.col("allow"), "block").otherwise("allow").alias("inherited")),
        "verdicts",
    )
    return named.join(verdicts, "name", "left").select(
        F.col("id").alias(key),
        "url",
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
        F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", "inherited", F.lit("allow")).alias("verdict"),
        (F.col("fit").isNull() & F.coalesce(F.col("inherited") == "block", F.lit(False))).alias("inherited"),
    )
