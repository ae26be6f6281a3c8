"""URL filter: editorial rules first, then path templates learned per host.

The paths of a host form a tree.  From the top, segment values that are rare under their
parent (ids, slugs, dates) become a wildcard, and so do branches whose share of bad pages
doesn't differ from that of their siblings.  A branch is followed for as long as it has enough
pages to split, good and bad ones among them.  What stays apart is a template.  A template is
rejected if the smoothed share of good pages among its labelled ones is too low.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrolake.session import stored

#: Parts of host names and paths that mark a page as unwanted.
UNWANTED_WORDS = ("adult", "ads", "bets", "casino", "pills", "spam")
#: Pages that a segment value needs to be more than a wildcard.
MIN_PAGES = 5
#: How many standard errors two shares of bad pages lie apart before their branches stay apart.
APART = 3.0
#: Smoothing: so many labelled pages with the parent's share of good ones are added to each branch and template.
PRIOR_PAGES = 2.0
#: Share of good pages on a host without labelled ones.
PRIOR_GOOD = 0.9
MIN_PURITY = 0.5

Rule = tuple[str, str]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host and the path of a url; both empty if it is null or has no ``://``."""
    parts = r"://([^/?#]*)([^?#]*)"
    upper = "".join(map(chr, range(65, 91)))
    host = F.translate(F.regexp_extract(url, parts, 1), upper, upper.lower())
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))


def matching_rule(rules: Sequence[Rule], value: int) -> Column:
    """Item ``value`` (0 verdict, 1 pattern) of the longest rule that fits the columns host and path, or null.

    A rule is a verdict and a pattern of a host and the start of a path, such as
    ``("block", "example.com/de/")``; it fits the host and all its subdomains.
    """
    def fits(pattern: str) -> Column:
        domain, _, start = pattern.partition("/")
        return ((F.col("host") == domain) | F.col("host").endswith(f".{domain}")) & F.col("path").startswith(f"/{start}")

    longest = sorted(rules, key=lambda rule: len(rule[1]), reverse=True)
    return F.coalesce(*[F.when(fits(rule[1]), F.lit(rule[value])) for rule in longest], F.lit(None).cast("string"))


def _literal_branches(rows: DataFrame, segment: str) -> DataFrame:
    """The (host, template, segment) branches that stay apart from their siblings."""
    counts = [F.count("*").alias("pages"), F.count("bad").alias("labelled"), F.count_if("bad").alias("bad")]
    branches = rows.where(F.col(segment).isNotNull()).groupBy("host", "template", segment).agg(*counts)
    parents = branches.groupBy("host", "template").agg(
        F.sum("labelled").alias("all_labelled"), F.sum("bad").alias("all_bad"))
    others, others_bad = F.col("all_labelled") - F.col("labelled"), F.col("all_bad") - F.col("bad")
    pooled = F.col("all_bad") / F.col("all_labelled")
    error = F.sqrt(pooled * (1 - pooled) * (1 / F.col("labelled") + 1 / others))
    apart = F.when((F.col("labelled") > 0) & (others > 0),
                   F.abs(F.col("bad") / F.col("labelled") - others_bad / others) > APART * error
                   ).otherwise((F.col("labelled") > 0) | (others > 0))
    return (branches.where(F.col("pages") >= MIN_PAGES).join(parents, ["host", "template"]).where(apart)
            .select("host", "template", segment, F.lit(True).alias("literal")))


def _smoothed_share() -> Column:
    """Share of good pages in a group of labelled pages, drawn towards the column parent_share."""
    good = F.count("bad") - F.count_if("bad")
    return (good + PRIOR_PAGES * F.max("parent_share")) / (F.count("bad") + PRIOR_PAGES)


def path_templates(urls: DataFrame) -> DataFrame:
    """Add ``template`` and ``purity`` to rows with host, path and ``bad`` (null: not labelled).

    Templates look like ``/news/*``.  Purity is the smoothed share of good pages among the
    labelled pages of the template on its host.  Few pages say little, so the share is drawn
    towards that of the branch the template belongs to, and so on up to the host, whose own
    share counts as it is: a host with only bad pages gets no credit.
    """
    carried = urls.columns
    segments = F.array_remove(F.split("path", "/"), "")
    rows = urls.withColumns({"segments": segments, "template": F.lit(""), "parent_share": F.lit(None).cast("double")})
    host_share = F.try_divide(F.count("bad") - F.count_if("bad"), F.count("bad"))
    done: list[DataFrame] = []
    level, splits = 0, True
    while splits:
        deeper = F.size("segments") > level
        share = _smoothed_share() if level else F.coalesce(host_share, F.lit(PRIOR_GOOD))
        branches = stored(rows.groupBy("host", "template").agg(
            share.alias("share"),
            ((F.count_if(deeper) >= MIN_PAGES) & (F.count_if(deeper & F.col("bad")) > 0)
             & (F.count_if(deeper & ~F.col("bad")) > 0)).alias("splits")), "branches")
        rows = rows.drop("parent_share").join(branches, ["host", "template"]).withColumnRenamed("share", "parent_share")
        rest = F.repeat(F.lit("/*"), F.size("segments") - level)
        done.append(rows.where(~(deeper & F.col("splits"))).select(
            *carried, "parent_share", F.concat("template", rest).alias("template")))
        splits = not branches.where("splits").isEmpty()
        if splits:
            rows = rows.where(deeper & F.col("splits")).withColumn("segment", F.get("segments", F.lit(level)))
            literal = stored(_literal_branches(rows, "segment"), "literal-branches")
            name = F.when(F.col("literal"), F.col("segment")).otherwise("*")
            rows = stored(rows.join(literal, ["host", "template", "segment"], "left").select(
                *carried, "segments", "parent_share", F.concat("template", F.lit("/"), name).alias("template")),
                "followed-urls")
            level += 1
    rows = reduce(DataFrame.unionByName, done)
    purity = stored(rows.groupBy("host", "template").agg(_smoothed_share().alias("purity")), "purity")
    return rows.join(purity, ["host", "template"]).select(*carried, "template", "purity")


def filter_urls(pages: DataFrame, rules: Sequence[Rule], unwanted: Sequence[str] = UNWANTED_WORDS) -> DataFrame:
    """One row (page_id, host, path, rule, verdict, template, purity) per row of ``pages`` (page_id, url).

    The longest fitting rule decides.  Other pages are judged by their template: pages are
    labelled bad by an unwanted word in host or path, and a template is blocked for all its
    pages or for none.  A null url, or one without ``://``, has no such word and is allowed.
    """
    host, path = host_and_path(F.col("url"))
    words = F.split(F.lower(F.concat("host", "path")), "[^a-z]+")
    unwanted_word = reduce(Column.__or__, [F.array_contains(words, word) for word in unwanted], F.lit(False))
    judged = pages.select("page_id", host.alias("host"), path.alias("path")).withColumns(
        {"rule": matching_rule(rules, 1), "decided": matching_rule(rules, 0)})
    labelled = judged.withColumn("bad", unwanted_word)
    by_template = F.when((F.col("purity") < MIN_PURITY) & (F.concat("host", "path") != ""), "block").otherwise("allow")
    return path_templates(labelled).select(
        "page_id", "host", "path", "rule", F.coalesce("decided", by_template).alias("verdict"), "template", "purity")
