"""URL rules for hosts and path prefixes, applied by a sorted sweep over reversed host names."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltcast.llm.storage import stored


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty without ``://``."""
    host = F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """The part after the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.coalesce(F.when(at > 0, F.substring(url, at + 3, F.length(url))), F.lit(""))


def host_key(host: Column) -> Column:
    """``www.example.com`` as ``com.example.www.``: a host's subdomains are the keys that begin with its own."""
    return F.concat(F.array_join(F.reverse(F.split(host, "[.]")), "."), F.lit("."))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Give every page the verdict of the longest rule that fits its URL.

    ``rules`` has host, path and verdict. A rule fits its host and all
    subdomains if the URL's path begins with the rule's path. The longest
    ``host + path`` wins, between equally long ones the longer host; of
    repeated rules the greater verdict string.

    Reversed host keys turn "host and subdomains" into intervals of a sorted
    order. Rules and pages are range-partitioned by key into blocks, so that
    one busy host spans many blocks. A sweep through each block keeps the
    active rules on a stack with one place per number of host labels: the last
    rule seen with k labels is the only one with k labels that can still
    enclose a later key. Each block starts with the stack that the blocks
    before it leave. The path rules of a single host travel as one row.

    A null URL or one without ``://`` has an empty host and path, fits no rule
    and gets ``default``, as do all pages when there are no rules. Repeated
    pages are each judged. Other columns are ignored.

    Returns page_id, host, path, rule, verdict.
    """
    by_host = rules.groupBy(host_key(F.col("host")).alias("key")).agg(
        F.collect_set(F.struct(F.length(F.concat("host", "path")).alias("size"), F.length("host").alias("host_size"),
                               F.col("verdict"), F.concat("host", "path").alias("rule"), F.col("path"))).alias("opened")
    ).withColumn("labels", F.size(F.split("key", "[.]")) - 1)
    deepest = by_host.agg(F.max("labels")).first()[0] or 0

    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    events = urls.withColumn("key", host_key(F.col("host"))).withColumn("is_page", F.lit(True)).unionByName(
        by_host.withColumn("is_page", F.lit(False)), allowMissingColumns=True
    )
    blocks = stored(
        events.repartitionByRange("key", "is_page", "page_id").withColumn("block", F.spark_partition_id()), "url-blocks"
    )

    # The stack a block leaves holds until a later block has a rule with as many labels.
    last_block = blocks.agg(F.max("block")).first()[0] or 0
    left = blocks.filter(~F.col("is_page")).groupBy("labels", "block").agg(F.max_by("opened", "key").alias("opened"), F.max("key").alias("key"))
    until = F.coalesce(F.lead("block").over(Window.partitionBy("labels").orderBy("block")), F.lit(last_block))
    carried = left.withColumn("until", until).filter("until > block").select(
        "labels", "opened", "key", F.lit(False).alias("is_page"), F.explode(F.sequence(F.col("block") + 1, "until")).alias("block")
    )

    sweep = Window.partitionBy("block").orderBy("key", "is_page").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    places = [
        F.last(F.when(F.col("labels") == k, F.struct("key", "opened")), ignorenulls=True).over(sweep).alias(f"place_{k}")
        for k in range(1, deepest + 1)
    ]
    judged = blocks.unionByName(carried, allowMissingColumns=True).select("page_id", "host", "path", "key", "is_page", *places).filter("is_page")
    fitting = [
        F.when(F.col("key").startswith(F.col(f"place_{k}.key")),
               F.array_max(F.filter(F.col(f"place_{k}.opened"), lambda r: F.col("path").startswith(r["path"]))))
        for k in range(1, deepest + 1)
    ]
    best = F.array_max(F.array(*fitting)) if fitting else None
    return judged.select(
        "page_id", "host", "path",
        (best["rule"] if fitting else F.lit(None).cast("string")).alias("rule"),
        (F.coalesce(best["verdict"], F.lit(default)) if fitting else F.lit(default)).alias("verdict"),
    )
