"""Allow or block urls by rules for hosts and paths, also under their other addresses.

A rule such as ``block example.com/de/`` fits its host, all subdomains, and paths
that start with its own.  Urls that redirect to each other or name each other
as canonical are one page: their links form connected components, and a rule
that blocks one address blocks the aliases that no rule names.  An explicit
allow anywhere in the component goes first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sylvan.llm.components import connected_components
from sylvan.llm.rows import stored
from sylvan.sources.workspace import new_run_dir

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column | str) -> Column:
    """What stands between the first ``://`` and the path, A-Z in lower case; empty if there is no ``://``."""
    host = F.regexp_extract(F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit("")), _PARTS, 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column | str) -> Column:
    """What follows the host, up to a query or fragment; empty if there is no ``://``."""
    return F.regexp_extract(F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit("")), _PARTS, 2)


def judge_urls(urls: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``url, host, path, rule, verdict`` for every distinct value of ``urls(url)``.

    ``rules`` has ``action`` (allow or block), ``host`` and ``path``; ``links`` has ``from_url, to_url``.  The longest
    rule that fits decides, an allow before a block of the same length.  ``rule`` is its host and path.  Where no rule
    fits, ``rule`` is null and the aliases decide: an allow rule for any of them allows, else a block rule blocks.
    Everything else is allowed.  A null url is kept, with an empty host and path, and has no aliases.
    """
    folder = new_run_dir(urls.sparkSession, "url_filters")
    ends = links.where("from_url is not null and to_url is not null and from_url <> to_url")
    every = urls.select("url").union(ends.select("from_url")).union(ends.select("to_url")).distinct()
    parted = every.select(F.struct("url").alias("address"), url_host("url").alias("host"), url_path("url").alias("path"))
    # Only endings with as many labels as some rule has can fit, so a host of many labels has few of them.
    labels = F.size(F.split("host", r"\."))
    depths = F.array(*[F.lit(r[0]) for r in rules.where("host is not null").select(labels).distinct().collect()]).cast("array<int>")
    suffixes = F.transform(F.filter(depths, lambda n: n <= labels), lambda n: F.call_function("substring_index", "host", F.lit("."), -n))
    named = rules.select(F.col("host").alias("suffix"), F.col("path").alias("start"), "action")
    fitting = (parted.withColumn("suffix", F.explode(suffixes)).join(named, "suffix").where(F.startswith("path", F.col("start")))
               .select("address", F.struct(F.length(F.concat("suffix", "start")).alias("length"), (F.col("action") == "allow").alias("allow"),
                                           F.concat("suffix", "start").alias("rule")).alias("best"))
               .groupBy("address").agg(F.max("best").alias("best")))
    ruled = stored(parted.join(fitting, "address", "left").select("address", "host", "path", "best.rule", "best.allow"), folder, "ruled")

    roots = connected_components(ends.select(F.col("from_url").alias("a"), F.col("to_url").alias("b")), f"{folder}/components")
    placed = (ruled.join(roots.select(F.struct(F.col("node").alias("url")).alias("address"), "root"), "address", "left")
              .withColumn("root", F.struct(F.coalesce("root", "address.url").alias("url"))))
    placed = stored(placed, folder, "placed")
    aliases = stored(placed.groupBy("root").agg(F.max("allow").alias("any_allowed")), folder, "aliases")
    asked = urls.select(F.struct("url").alias("address")).distinct()
    allowed = F.coalesce("allow", "any_allowed", F.lit(True))
    return (placed.join(aliases.select("root", "any_allowed"), "root").join(asked, "address", "left_semi")
            .select("address.url", "host", "path", "rule", F.when(allowed, "allow").otherwise("block").alias("verdict")))


def judge_pages(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages(page_id, url)``; see :func:`judge_urls`."""
    judged = stored(judge_urls(pages.select("url"), rules, links), new_run_dir(pages.sparkSession, "url_filters"), "judged")
    address = F.struct("url").alias("address")
    return (pages.select("page_id", address).join(judged.select(address, "host", "path", "rule", "verdict"), "address")
            .select("page_id", "host", "path", "rule", "verdict"))
