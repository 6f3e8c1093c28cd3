"""URL filter: explicit rules first, then the reputation of the host.

Pages that a rule decides are the labelled outcomes of their host. A host with few of
them borrows from its registered domain, and that from its suffix: the outcomes of a
level update a beta prior centred on the level above, whose strength follows from how
much the units of that level differ (empirical Bayes). A page without a rule is blocked
when even the upper bound of its host's share of allowed pages is under one half.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Suffixes of two parts under which domains are registered; any other suffix is the last part.
TWO_PART_SUFFIXES = ("ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.ar", "com.au", "com.br", "com.cn", "com.mx", "com.tr", "gov.uk", "org.au", "org.uk")
# Standard deviations between the mean and the bound of a reputation.
BOUND = 2.0
# Limits of a prior's strength, in pages: units that all look alike or all differ give no finite estimate.
WEAKEST, STRONGEST = 1.0, 1000.0


class UrlRule(NamedTuple):
    """``pattern`` is a host and a path prefix; the host stands for its subdomains too."""

    verdict: str
    pattern: str


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark, hash or the end; A to Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), "^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """The longest rule that fits, as a struct of pattern and verdict; null without one."""
    found = []
    for rule in sorted(rules, key=lambda r: -len(r.pattern)):
        name, slash, rest = rule.pattern.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found.append(F.when(fits, F.struct(F.lit(rule.pattern).alias("pattern"), F.lit(rule.verdict).alias("verdict"))))
    return F.coalesce(*found) if found else F.lit(None).cast("struct<pattern:string,verdict:string>")


def _strength(units: DataFrame) -> float:
    """Pages that the prior of these units counts for: few if their shares of allowed pages differ much."""
    share = F.col("allowed") / F.col("labelled")
    got = units.where("labelled > 0").agg(
        (F.sum("allowed") / F.sum("labelled")).alias("mean"), F.sum("labelled").alias("n"), F.count("*").alias("units"),
        F.sum(F.col("labelled") * share * share).alias("squares"), F.sum(F.col("labelled") ** 2).alias("n2")).first()
    if not got.n or got.units < 2:
        return WEAKEST
    within = got.mean * (1 - got.mean)
    between = (got.squares - got.n * got.mean**2 - (got.units - 1) * within) / (got.n - got.n2 / got.n)
    return min(max(within / between - 1, WEAKEST), STRONGEST) if between > 0 else STRONGEST


def _shrunk(units: DataFrame, above: Column) -> DataFrame:
    """Adds the posterior ``mean`` and ``weight`` of each unit, given the mean of the level above."""
    strength = _strength(units)
    weight = F.col("labelled") + strength
    return units.withColumns({"mean": (F.col("allowed") + strength * above) / weight, "weight": weight})


def host_reputation(pages: DataFrame) -> DataFrame:
    """Posterior ``mean`` and ``weight`` (pages) of the share of allowed pages for each ``host``.

    ``pages`` has ``host`` and ``verdict``, null where no outcome is known.
    """
    parts = F.split("host", "\\.")
    size = F.when(F.array_join(F.slice(parts, -2, 2), ".").isin(*TWO_PART_SUFFIXES), 2).otherwise(1)
    tail = lambda n: F.when(F.size(parts) > n, F.array_join(F.slice(parts, -n, n), ".")).otherwise(F.col("host"))
    hosts = pages.groupBy("host").agg(F.count("verdict").alias("labelled"), F.count_if(F.col("verdict") == "allow").alias("allowed"))
    hosts = hosts.withColumns({"domain": tail(size + 1), "suffix": tail(size)})
    sums = (F.sum("labelled").alias("labelled"), F.sum("allowed").alias("allowed"))
    domains = hosts.groupBy("domain", "suffix").agg(*sums)
    suffixes = domains.groupBy("suffix").agg(*sums)
    total = suffixes.agg(*sums).first()
    overall = ((total.allowed or 0) + 1) / ((total.labelled or 0) + 2)
    suffixes = _shrunk(suffixes, F.lit(overall)).select("suffix", F.col("mean").alias("above"))
    domains = _shrunk(domains.join(suffixes, "suffix"), F.col("above")).select("domain", F.col("mean").alias("above"))
    return _shrunk(hosts.join(domains, "domain"), F.col("above")).select("host", "mean", "weight")


def judge_urls(pages: DataFrame, rules: list[UrlRule]) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    A null url, or one without ``://``, has an empty host and path, which no rule fits;
    such pages share one reputation. Repeated rows count each. Input columns with the
    names of the new ones are replaced.
    """
    judged = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    judged = judged.withColumn("_rule", longest_rule(F.col("host"), F.col("path"), rules))
    reputation = host_reputation(judged.select("host", F.col("_rule.verdict").alias("verdict")))
    share = F.col("_mean")
    bound = share + BOUND * F.sqrt(share * (1 - share) / (F.col("_weight") + 1))
    return (judged.join(reputation.select("host", F.col("mean").alias("_mean"), F.col("weight").alias("_weight")), "host")
            .withColumns({"rule": F.col("_rule.pattern"), "verdict": F.coalesce("_rule.verdict", F.when(bound < 0.5, "block").otherwise("allow"))})
            .drop("_rule", "_mean", "_weight"))
