"""Evaluate captured URLs against dated block and allow lists, in Spark expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm.frames import spare

#: Copies of each host's list entries, over which a host's captures are spread.
SPREAD = 16


def host_of(url: Column) -> Column:
    """Lower-case host of an absolute URL, without user, port and a final dot; empty if there is none."""
    return F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*?)\.?(?::\d*)?(?:[/?#]|$)", 1))


def path_of(url: Column) -> Column:
    return F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)", 1)


def intervals(entries: DataFrame) -> DataFrame:
    """Turn dated list entries into the times they were in force: [since, until), until null if still listed.

    ``entries``: domain, path (prefix, may be null), verdict (``block``,
    ``allow`` or ``remove``) and listed_at. A later entry for the same domain
    and path ends an earlier one; of entries at the same instant, block counts
    before allow before remove. Entries without domain, verdict or time are left out.
    """
    rank = F.when(F.col("verdict") == "block", 0).when(F.col("verdict") == "allow", 1).otherwise(2)
    clean = (entries.filter("domain is not null and verdict is not null and listed_at is not null")
             .select(F.lower("domain").alias("domain"), F.coalesce("path", F.lit("")).alias("path"), F.col("listed_at").alias("since"), F.struct(rank.alias("rank"), "verdict").alias("v"))
             .groupBy("domain", "path", "since").agg(F.min("v").alias("v")))
    later = F.lead("since").over(Window.partitionBy("domain", "path").orderBy("since"))
    return clean.select("domain", "path", F.col("v.verdict").alias("verdict"), "since", later.alias("until")).filter("verdict <> 'remove'")


def judge_captures(captures: DataFrame, entries: DataFrame, url_col: str = "url", time_col: str = "fetched_at") -> DataFrame:
    """Append verdict, rule (domain and path) and rule_since: the list entry in force when the page was fetched.

    An entry covers its domain, all subdomains and, if it has a path, only URLs
    of that path and below it; a path covers whole names between slashes. The most specific active entry decides (longest domain, then
    longest path). Captures without an active entry, without host or without
    fetch time are ``unlisted`` with a null rule. Columns with these names are
    replaced; repeated captures are each judged.

    Each distinct host is looked up once; the result joins the captures in
    16 parts a host, so that a host with very many pages is spread out.
    """
    captures = captures.drop("verdict", "rule", "rule_since")
    host, part, listed, best = spare(captures.columns, "_host", "_part", "_listed", "_best")
    found = captures.withColumns({host: host_of(F.col(url_col)), part: F.pmod(F.xxhash64(url_col, time_col), F.lit(SPREAD)).cast("int")})

    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    hosts = found.select(F.col(host).alias("host")).filter("host <> ''").distinct().withColumn("domain", F.explode(suffixes))
    own = (hosts.join(intervals(entries), "domain").groupBy("host")
           .agg(F.collect_list(F.struct(F.length("domain").alias("reach"), F.length("path").alias("depth"), "since", "until", "domain", "path", "verdict")).alias(listed))
           .withColumn(part, F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))).withColumnRenamed("host", host))

    time, path = F.col(time_col), F.concat(path_of(F.col(url_col)), F.lit("/"))
    active = F.filter(listed, lambda e: (e.since <= time) & (e.until.isNull() | (time < e.until)) & F.startswith(path, F.concat(F.rtrim(e.path, F.lit("/")), F.lit("/"))))
    out = found.join(own, [host, part], "left").withColumn(best, F.array_max(active))
    return out.withColumns({"verdict": F.coalesce(F.col(best)["verdict"], F.lit("unlisted")), "rule": F.concat(F.col(best)["domain"], F.col(best)["path"]),
                            "rule_since": F.col(best)["since"]}).drop(host, part, listed, best)
