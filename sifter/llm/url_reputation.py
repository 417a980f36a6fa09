"""URL filtering by host reputation, with shrinkage from host to domain to suffix.

Few labelled pages of a host say little about it. Each host's share of bad
pages is therefore drawn towards that of its registered domain, the domain's
towards its suffix, and the suffix's towards all hosts, each as the prior of a
beta-binomial model. How strongly is read from the data: the more alike the
groups of a level are, the more their common rate counts. A host is blocked
only when even the lower bound of its posterior is bad.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sifter.llm import public_suffixes
from sifter.llm.stored import stored, with_columns_of


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or null. Of equals, a block wins."""
    fits = [F.when(((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path),
                   F.struct(F.lit(len(r.host + r.path)).alias("size"), F.lit(r.verdict).alias("verdict"),
                            F.lit(r.host + r.path).alias("rule"))) for r in rules]
    best = F.array_max(F.filter(F.array(*fits), lambda x: x.isNotNull())) if fits else F.lit(None)
    return best if fits else F.struct(F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"))


def with_site(hosts: DataFrame) -> DataFrame:
    """Add ``domain``, the registered domain of ``host``, and ``suffix``, the public suffix it lies below.

    User names, ports and a final dot do not count. An IP address is a domain of
    its own, and all addresses share one suffix.
    """
    name = F.regexp_replace("host", r"(?s)^.*@|\.*(:\d*)?\z", "")
    last, pair = (F.substring_index("__name", ".", -n) for n in (1, 2))
    address = F.col("__name").rlike(r"^(\d{1,3}(\.\d{1,3}){3}|\[.*\])\z")
    public = pair.isin(public_suffixes.TWO_LABELS) | last.isin(public_suffixes.ALL_BELOW)
    return hosts.withColumn("__name", name) \
        .withColumn("suffix", F.when(address, "[address]").when(public, pair).otherwise(last)) \
        .withColumn("domain", F.when(address, F.col("__name")).when(F.col("suffix") == pair, F.substring_index("__name", ".", -3))
                    .otherwise(pair)).drop("__name")


def _strength(groups: DataFrame, rate: str) -> float:
    """How many pages the common rate of a level counts for, by the method of moments.

    Compares how far the groups' rates lie from their prior with what chance
    alone would make of their sizes.
    """
    off = F.col("n") * F.pow(F.col("bad") / F.col("n") - F.col(rate), 2)
    chance = F.col(rate) * (1 - F.col(rate))
    r = groups.where("n > 0").agg(F.sum(off).alias("off"), F.sum(chance).alias("chance"),
                                  F.sum(chance * (F.col("n") - 1)).alias("more")).first()
    if not r.chance:
        return 2.0
    within = min(max((r.off - r.chance) / r.more, 0.001), 0.9) if r.more else 0.5
    return 1 / within - 1


def host_reputation(outcomes: DataFrame, host_col: str = "host", bad_col: str = "bad",
                    confidence_z: float = 1.645) -> DataFrame:
    """Posterior share of bad pages of each host, from labelled page outcomes.

    ``bad_col`` is 1 for a bad page, 0 for a good one and null without a label;
    hosts without any label get their domain's rate. Null hosts count as one
    host without name. Returns ``host``, ``n``, ``bad``, ``rate`` and ``lower``,
    a bound that the rate exceeds with the given confidence.
    """
    name = F.coalesce(F.col(host_col), F.lit(""))
    hosts = outcomes.groupBy(name.alias("host")).agg(
        F.count(bad_col).alias("n"), F.coalesce(F.sum(bad_col), F.lit(0)).alias("bad"))
    hosts = stored(with_site(hosts), "hosts")
    everything = hosts.agg(F.sum("bad").alias("bad"), F.sum("n").alias("n")).first()
    prior = F.lit(((everything.bad or 0) + 1) / ((everything.n or 0) + 2))
    above = None
    for level, parent in (("suffix", None), ("domain", "suffix"), ("host", "domain")):
        keys = [level] + ([parent] if parent else [])
        groups = hosts if level == "host" else hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        groups = groups.join(above, parent) if parent else groups.withColumn("prior", prior)
        weight = _strength(groups, "prior")
        a, b = F.col("bad") + weight * F.col("prior"), F.col("n") - F.col("bad") + weight * (1 - F.col("prior"))
        groups = groups.withColumn("rate", a / (a + b)).withColumn(
            "lower", F.col("rate") - confidence_z * F.sqrt(F.col("rate") * (1 - F.col("rate")) / (a + b + 1)))
        above = groups.select(level, F.col("rate").alias("prior"))
    return groups.select("host", "n", "bad", "rate", "lower")


def filter_urls(pages: DataFrame, rules: list[Rule], url_col: str = "url", bad: Column | None = None,
                block_above: float = 0.5) -> DataFrame:
    """Judge every page by its URL.

    The longest rule that fits decides. Other pages are blocked if the lower
    bound of their host's posterior share of bad pages is above ``block_above``.
    ``bad`` labels pages (1 bad, 0 good, null unknown); without it, pages that a
    rule decides are the labelled ones.

    Returns all columns of ``pages`` and ``host``, ``path``, ``rule`` (null if
    none fits), ``bad_rate`` and ``verdict`` (``allow`` or ``block``); columns of
    these names are replaced. A null URL, or one without ``://``, has an empty
    host and path; such pages share one reputation.
    """
    rows = with_columns_of(pages, ["host", "path", "rule", "bad_rate", "verdict"])
    url = F.col(url_col).cast("string")
    rows = rows.withColumns({"host": host_of(url), "path": path_of(url)})
    rows = rows.withColumn("__best", longest_rule(F.col("host"), F.col("path"), rules))
    label = bad if bad is not None else (F.col("__best.verdict") == "block")
    known = host_reputation(rows.select("host", label.cast("int").alias("bad")))
    known = known.select(F.col("host").alias("__host"), F.col("rate").alias("bad_rate"), F.col("lower").alias("__lower"))
    verdict = F.coalesce("__best.verdict", F.when(F.col("__lower") > block_above, "block").otherwise("allow"))
    return rows.join(known, rows.host == known["__host"], "left") \
        .withColumns({"rule": F.col("__best.rule"), "verdict": verdict}).drop("__best", "__host", "__lower")
