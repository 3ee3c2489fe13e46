"""Blocking pages by URL rules, with decisions that follow redirects and canonical links.

A rule names a host and a path. Pages without a rule of their own share the decision of the
URLs that lead to the same page: components of redirect and canonical-link edges are found
on the cluster, and a block on one member holds for all others unless a member is allowed by
a rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.llm.graphs import components, stored

ALLOW, BLOCK = "allow", "block"

#: Query parameters that say where a visitor came from; the page is the same without them.
TRACKING = ["fbclid", "gclid", "ref", "utm_campaign", "utm_content", "utm_medium", "utm_source", "utm_term"]


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else ''."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else ''."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def tidy_url(url: Column) -> Column:
    """The URL without its fragment and without tracking parameters."""
    bare = F.regexp_replace(url, r"#(?s:.*)$", "")
    bare = F.regexp_replace(bare, rf"(?<=[?&])(?:{'|'.join(TRACKING)})=[^&]*(?:&|$)", "")
    return F.regexp_replace(bare, r"[?&]$", "")


def _resolved(url: Column, link: Column) -> Column:
    """``link`` as a browser at ``url`` reads it: ``.`` and ``..`` are steps of the path."""
    link = F.regexp_replace(link, r"#(?s:.*)$", "")
    scheme, site = F.regexp_extract(url, r"^[^:/?#]+:", 0), F.regexp_extract(url, r"^[^:/?#]+://[^/?#]*", 0)
    path = F.regexp_extract(link, r"^[^?]*", 0)
    query = F.substring(link, F.length(path) + 1, F.length(link))
    folder = F.concat(F.lit("/"), F.regexp_extract(url_path(url), r"^/((?s:.*)/)?", 1))
    whole = F.when(path.startswith("/"), path).otherwise(F.concat(folder, path))
    steps = F.split(F.regexp_replace(whole, r"(?<=/)(\.\.?)$", "$1/"), "/")
    kept = F.aggregate(F.slice(steps, 2, F.size(steps)), F.array().cast("array<string>"), lambda done, step: (
        F.when(step == ".", done).when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))))
        .otherwise(F.concat(done, F.array(step)))))
    relative = F.concat(site, F.when(path == "", url_path(url)).otherwise(F.concat(F.lit("/"), F.array_join(kept, "/"))), query)
    return (F.when(link == "", F.regexp_replace(url, r"#(?s:.*)$", "")).when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link)
            .when(link.startswith("//"), F.concat(scheme, link)).when(site != "", relative))


def page_links(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Edges (``url``, ``to``): each page's canonical links, immediate redirects and tidy URL.

    Addresses in a page may be relative to its URL. Every address leads to its own tidy URL
    too, so that pages meet whose links differ in tracking parameters only.
    """
    url, html = F.col(url_column), F.col(html_column)
    tags = F.regexp_extract_all(html, F.lit(r"""(?i)<link\s(?=[^>]*?rel\s*=\s*["']?canonical\b)[^>]*>"""), F.lit(0))
    canonical = F.transform(tags, lambda t: F.regexp_extract(t, r"""(?i)\shref\s*=\s*["']?([^"'\s>]+)""", 1))
    refresh = F.regexp_extract_all(
        html, F.lit(r"""(?i)<meta\s(?=[^>]*?http-equiv\s*=\s*["']?refresh\b)[^>]*?url=["']?([^"'\s>]+)"""), F.lit(1))
    none = F.array().cast("array<string>")
    named = F.filter(F.concat(F.coalesce(canonical, none), F.coalesce(refresh, none)), lambda n: n != "")
    rows = pages.where(url.isNotNull()).select(url.alias("url"), named.alias("named"))
    links = (rows.where(F.size("named") > 0).select("url", F.explode("named").alias("link"))
             .select("url", _resolved(F.col("url"), F.replace("link", F.lit("&amp;"), F.lit("&"))).alias("to")))
    tidy = rows.select("url", tidy_url(F.col("url")).alias("to"))
    return tidy.union(links).union(links.select(F.col("to").alias("url"), tidy_url(F.col("to")).alias("to"))).where("url != to")


def judge(urls: DataFrame, rules: DataFrame, url_column: str = "url") -> DataFrame:
    """``urls`` with ``host``, ``path``, the fitting ``rule`` and its ``verdict``, or NULLs.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all
    subdomains where the URL's path starts with the rule's; the longest wins, and of rules
    alike an allowing one. Rules are matched to the different hosts first, so hosts with
    many pages cost no more than others.
    """
    urls = urls.withColumns({"host": url_host(F.col(url_column)), "path": url_path(F.col(url_column))})
    listed = rules.select(F.lower("host").alias("_suffix"), F.struct(
        F.length(F.concat("host", "path")).alias("length"), (F.col("verdict") == ALLOW).alias("allows"),
        F.col("path").alias("begins"), F.concat("host", "path").alias("rule")).alias("_rule"))
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    # Written, so that its size is known: a short list of hosts reaches the pages without a shuffle.
    fitting = stored(urls.select("host").distinct().select(F.col("host").alias("_host"), F.explode(suffixes).alias("_suffix"))
                     .join(listed, "_suffix").groupBy("_host").agg(F.collect_list("_rule").alias("_rules")), "host-rules")
    best = F.array_max(F.filter("_rules", lambda r: F.col("path").startswith(r["begins"])))
    return (urls.join(fitting, F.col("host") == F.col("_host"), "left").withColumn("_best", best)
            .withColumn("rule", F.col("_best.rule"))
            .withColumn("verdict", F.when(F.col("_best.allows"), ALLOW).when(~F.col("_best.allows"), BLOCK))
            .drop("_host", "_rules", "_best"))


def filter_pages(pages: DataFrame, rules: DataFrame, links: DataFrame, id_column: str = "page_id",
                 url_column: str = "url") -> DataFrame:
    """Per row: the id, ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``).

    A rule of the page's own decides. Else, among all URLs joined to it by ``links``
    (``url``, ``to``; directions don't matter), one allowed by a rule allows it, one blocked
    by a rule blocks it, and without either it is allowed. NULL and malformed URLs have no
    host and are allowed. Rows are neither merged nor dropped.
    """
    named = stored(components(links.select("url", "to")), "aliases")
    members = named.select(F.col("node").alias("member"), "component").union(
        named.select("component", "component").distinct())
    told = judge(members, rules, "member")
    # A shared decision matters only where a rule has something to say.
    decided = (told.where("verdict is not null").groupBy("component")
               .agg(F.min("verdict").alias("_shared")))
    shared = members.join(decided, "component").select(F.col("member").alias("_url"), "_shared")
    rows = pages.select(F.col(id_column), F.col(url_column).alias("_page_url"))
    return (judge(rows, rules, "_page_url").join(shared, F.col("_page_url") == F.col("_url"), "left")
            .select(id_column, "host", "path", "rule", F.coalesce("verdict", "_shared", F.lit(ALLOW)).alias("verdict")))
