"""Filtering web pages by explicit url rules and, elsewhere, host reputation.

Rules such as ``("block", "example.com/en/")`` decide the pages they fit. Their
outcomes are the evidence about each host. A host with few decided pages says
little by itself, so its share of blocked pages is shrunk towards that of its
registered domain, the domain's towards its suffix, and the suffix's towards
the whole table: a beta prior at each level whose mean is the parent's
estimate and whose strength comes from the spread between siblings.
Pages without a rule are blocked when even the lower bound of the host's
posterior says that most of its pages are bad.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.lineage import checkpoint
from cartwheel.llm.text import lower_ascii

#: Public suffixes of two labels under which domains are registered.
TWO_LABEL_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "net.au", "co.nz", "co.jp", "com.br", "co.in", "co.za")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without a ``://``."""
    url, pattern = F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return lower_ascii(F.regexp_extract(url, pattern, 1)), F.regexp_extract(url, pattern, 2)


def matching_rule(rules: list[tuple[str, str]], host: Column, path: Column) -> tuple[Column, Column]:
    """The longest rule that fits a url, and its verdict; null without one.

    A rule is host and path prefix in one string. It fits its host and all
    subdomains.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for action, pattern in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = pattern.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        rule, verdict = F.when(fits, pattern).otherwise(rule), F.when(fits, action).otherwise(verdict)
    return rule, verdict


def _strength(groups: DataFrame, default: float) -> float:
    """Prior strength from the spread of sibling shares around their parents'.

    ``groups`` has n, bad and prior per sibling. Method of moments for the
    beta-binomial: the variance beyond binomial noise gives the correlation
    within a group, and the strength is its inverse less one.
    """
    noise = F.col("prior") * (1 - F.col("prior"))
    beyond, scale = groups.where("n > 1").agg(
        F.sum(F.col("n") * F.pow(F.col("bad") / F.col("n") - F.col("prior"), 2) - noise),
        F.sum(noise * (F.col("n") - 1))).first()
    if not scale:
        return default
    within = min(max(beyond / scale, 1e-3), 0.5)
    return 1 / within - 1


def host_reputation(outcomes: DataFrame, default_strength: float = 10.0, z: float = 1.645) -> DataFrame:
    """Posterior share of bad pages per host, with a one-sided lower bound.

    ``outcomes`` has one row per page: ``host`` and ``bad`` (1, 0 or null for
    an undecided page). Returns ``host``, ``n``, ``bad``, ``share`` and
    ``lower_bound`` (95 % by default, from the posterior's normal form). The
    doubt about a parent's share adds to that of a host with little evidence.
    Without any decided page every share is one half.
    """
    labels = F.split("host", r"\.")
    two = F.concat_ws(".", F.slice(labels, -2, 2))
    long_suffix = two.isin(*TWO_LABEL_SUFFIXES) & (F.size(labels) > 2)
    hosts = checkpoint(
        outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
        .withColumn("domain", F.when(F.size(labels) < 2, F.col("host")).when(
            long_suffix, F.concat_ws(".", F.slice(labels, -3, 3))).otherwise(two))
        .withColumn("suffix", F.when(long_suffix, two).otherwise(F.element_at(labels, -1))))

    n, bad = hosts.agg(F.sum("n"), F.sum("bad")).first()
    share = (bad + 1) / (n + 2) if n else 0.5
    estimate = hosts.select("suffix").distinct().withColumns({
        "prior": F.lit(share), "doubt": F.lit(share * (1 - share) / ((n or 0) + 3))})
    for level, parent in (("suffix", "suffix"), ("domain", "suffix"), ("host", "domain")):
        own = hosts.groupBy(*dict.fromkeys((level, parent))).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        own = own.join(estimate, parent)
        s = _strength(own, default_strength)
        own = own.withColumn("share", (F.col("bad") + s * F.col("prior")) / (F.col("n") + s)).withColumn(
            "variance", F.col("share") * (1 - F.col("share")) / (F.col("n") + s + 1)
            + F.pow(s / (F.col("n") + s), 2) * F.col("doubt"))
        estimate = own.select(level, F.col("share").alias("prior"), F.col("variance").alias("doubt"))
    return own.select("host", "n", "bad", "share",
                      F.greatest(F.lit(0.0), F.col("share") - z * F.sqrt("variance")).alias("lower_bound"))


def judge_pages(pages: DataFrame, rules: list[tuple[str, str]], max_bad_share: float = 0.5) -> DataFrame:
    """Allow or block every page.

    ``pages`` needs ``page_id`` and ``url``. Returns ``page_id``, ``host``,
    ``path``, ``rule`` (null where none fits), ``verdict`` and the host's
    ``bad_share``, the posterior lower bound (null where a rule decided).

    A null url, or one without ``://``, has an empty host and path. All such
    pages count as one host without evidence, judged by the whole table's
    share. Repeated rows are each judged.
    """
    host, path = url_parts(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, verdict = matching_rule(rules, F.col("host"), F.col("path"))
    ruled = parsed.withColumns({"rule": rule, "verdict": verdict})
    reputation = host_reputation(ruled.select("host", F.when(F.col("verdict").isNotNull(), (
        F.col("verdict") == "block").cast("int")).alias("bad"))).select("host", F.col("lower_bound").alias("bad_share"))
    columns = ("page_id", "host", "path", "rule", "verdict", "bad_share")
    decided = ruled.where(F.col("verdict").isNotNull()).withColumn("bad_share", F.lit(None).cast("double"))
    open_pages = ruled.where(F.col("verdict").isNull()).drop("verdict").join(reputation, "host", "left").withColumn(
        "verdict", F.when(F.col("bad_share") > max_bad_share, "block").otherwise("allow"))
    return reduce(DataFrame.unionByName, [decided.select(*columns), open_pages.select(*columns)])
