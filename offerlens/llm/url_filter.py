"""Judge pages by url rules, and other pages by the company their host keeps.

Rules block or allow a host with its subdomains, or a part of their paths.
Pages without a rule are judged by host: trust starts at the hosts of allowed
pages and follows links, distrust starts at the hosts of blocked pages and
follows links backwards, to those who link to them.  Both are personalised
PageRanks.  What reaches a host is compared with what would reach it if every
page were such a start, so neither a host's size nor the distance over which
trust fades matters.  Where a host's links are unknown, its tie to its parent
domain still connects it with its siblings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm.text import ascii_lower, at
from offerlens.session import materialize, new_work_dir
from offerlens.sources.tables import read_table

#: (host, path prefix, verdict)
RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
DAMPING = 0.85
ITERATIONS = 12
THRESHOLD = 0.5
_DOMAIN_TIE = 0.1  # weight of the tie to the parent domain, against one for a link
_OWN_TIE = 1.0  # weight of a host's tie to itself; without it, a host with no links would pass everything on to its domain


def rule_table(spark: SparkSession, rules) -> DataFrame:
    """``rules`` as a table: rule_host, rule_path, verdict."""
    names = ("rule_host", "rule_path", "verdict")
    rows = F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(names, rule)]) for rule in rules])
    return spark.range(1).select(F.inline(rows))


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next /, ? or #; empty without it."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def suffixes(host: Column) -> Column:
    """The host itself and all its parent domains."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def host_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """host and ``rules``: all rules that fit it, the longest first; on a tie the blocking one."""
    named = hosts.select("host", F.explode(suffixes(F.col("host"))).alias("domain"))
    rule = F.struct(
        (-F.length(F.concat("rule_host", "rule_path"))).alias("order"), (F.col("verdict") != "block").alias("allows"),
        F.col("rule_path").alias("path"), F.concat("rule_host", "rule_path").alias("rule"), "verdict",
    )
    fits = named.join(rules, F.col("domain") == F.col("rule_host"))
    return fits.groupBy("host").agg(F.array_sort(F.collect_set(rule)).alias("rules"))


def host_links(pages: DataFrame) -> DataFrame:
    """src, dst, weight: links between hosts in ``pages`` (host, html), and ties to parent domains and to itself."""
    targets = F.regexp_extract_all("html", F.lit(r"""(?i)<a\s[^>]*?href\s*=\s*["']?((?:https?:)?//[^/?#"'\s>]+)"""), F.lit(1))
    links = pages.where("host != ''").select(F.col("host").alias("src"), F.explode(targets).alias("url"))
    links = links.select("src", ascii_lower(F.regexp_extract("url", "//(.*)$", 1)).alias("dst")).where("dst != '' and src != dst")
    links = links.groupBy("src", "dst").agg(F.count("*").cast("double").alias("weight"))
    hosts = pages.where("host != ''").select("host").distinct().select(F.explode(suffixes(F.col("host"))).alias("src")).distinct()
    tie = hosts.select("src", F.regexp_extract("src", r"^[^.]*\.(.+\..+)$", 1).alias("dst")).where("dst != ''")
    both = tie.unionByName(tie.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    ties = both.withColumn("weight", F.lit(_DOMAIN_TIE)).unionByName(hosts.select("src", F.col("src").alias("dst"), F.lit(_OWN_TIE).alias("weight")))
    return links.unionByName(ties).groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def spread(seeds: DataFrame, links: DataFrame, damping: float = DAMPING, iterations: int = ITERATIONS) -> DataFrame:
    """Personalised PageRank of several kinds of seeds at once: kind, host, amount, most.

    ``seeds`` has kind, host, amount and most, the amount if every page were a
    seed; ``links`` has kind, src, dst, weight.  Both amounts spread alike and
    are kept in the seeds' unit.  What reaches a host without links stays
    there.  Each step is written to the shared work folder.
    """
    folder = new_work_dir(links.sparkSession, "host-spread")
    out = links.groupBy("kind", "src").agg(F.sum("weight").alias("all"))
    shares = materialize(links.join(out, ["kind", "src"]).select("kind", "src", "dst", (F.col("weight") / F.col("all")).alias("share")), f"{folder}/shares")
    amounts = ("amount", "most")
    now = materialize(seeds.select("kind", "host", *amounts), f"{folder}/seeds")
    start = now.select("kind", "host", *[(F.col(c) * (1 - damping)).alias(c) for c in amounts])
    for step in range(iterations):
        share = F.coalesce("share", F.lit(1.0)) * damping
        moved = now.join(shares.withColumnRenamed("src", "host"), ["kind", "host"], "left").select(
            "kind", F.coalesce("dst", "host").alias("host"), *[(F.col(c) * share).alias(c) for c in amounts]
        )
        now = materialize(moved.unionByName(start).groupBy("kind", "host").agg(*[F.sum(c).alias(c) for c in amounts]), f"{folder}/{step}")
    return now


def judge_pages(pages: DataFrame, rules: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """page_id, host, path, rule, verdict, distrust for every row of ``pages`` (page_id, url, html).

    ``rules`` has rule_host, rule_path and verdict (block or allow).  A rule
    fits a host and its subdomains where the path starts with the rule's; the
    longest rule wins.  Without a rule, a page is blocked if its host's
    ``distrust`` is over ``threshold``: the share of blocked pages in all that
    reaches the host backwards, less the share of allowed ones in all that
    reaches it forwards.
    A null url, or one without ``://``, has no host and is allowed.
    """
    folder = new_work_dir(pages.sparkSession, "url-filter")
    named = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    counts = named.groupBy("host").agg(F.count("*").alias("pages"))
    ruled = materialize(counts.join(host_rules(counts, rules), "host", "left"), f"{folder}/hosts")
    matched = at(F.filter("rules", lambda r: F.startswith(F.col("path"), r["path"])), F.lit(0))
    judged = named.join(ruled.select("host", "rules"), "host").withColumn("match", matched).drop("rules")
    kinds = F.explode(F.array(F.lit("allow"), F.lit("block"))).alias("kind")
    seeds = judged.where("host != ''").select("host", "match.verdict", kinds).groupBy("kind", "host").agg(
        F.count_if(F.col("verdict") == F.col("kind")).cast("double").alias("amount"), F.count("*").cast("double").alias("most")
    )
    links = host_links(pages.select(host_of(F.col("url")).alias("host"), "html"))
    back = links.select(F.lit("block").alias("kind"), F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")
    amounts = spread(seeds, links.withColumn("kind", F.lit("allow")).unionByName(back))
    share = F.col("amount") / F.col("most")
    distrust = amounts.groupBy("host").agg(F.sum(F.when(F.col("kind") == "block", share).otherwise(-share)).alias("distrust"))
    hosts = materialize(
        ruled.join(distrust, "host", "left").select("host", "rules", F.coalesce("distrust", F.lit(0.0)).alias("distrust")),
        f"{folder}/judged-hosts",
    )
    final = named.join(hosts, "host").withColumn("match", matched)
    by_host = F.when((F.col("host") != "") & (F.col("distrust") > threshold), "block").otherwise("allow")
    return final.select("page_id", "host", "path", F.col("match.rule").alias("rule"), F.coalesce("match.verdict", by_host).alias("verdict"), "distrust")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages to keep, by the rules and by what their hosts are linked with."""
    return judge_pages(read_table(spark, data_dir, "pages", ["page_id", "url", "html"]), rule_table(spark, RULES))
