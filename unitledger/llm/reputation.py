"""Filter pages by site rules and by the reputation of their host.

Some pages have a known outcome, good or bad. A host's share of bad pages is
estimated by empirical Bayes: its outcomes update a beta prior whose mean is the
estimate for the host's registered domain, which in turn starts from that of the
public suffix, and that from all pages. How strongly each level pulls is measured
from how much the groups below it differ. A host is blocked only if even the lower
bound of its posterior lies above the limit, so few outcomes never block a host
whose neighbours are good.

A NULL url, or one without ``://``, has an empty host and path and is judged like
the pages of any other host. Repeated pages are each judged; repeated outcomes
each count. Without any outcome all hosts pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unitledger.llm.rows import settled, url_host, url_path

#: A long-standing second level of country domains, as in ``co.uk``; with it the suffix has two parts.
SECOND_LEVELS = ("ac", "co", "com", "edu", "gov", "net", "org")


def matching_rule(host: Column, path: Column, sites: Sequence[str]) -> Column:
    """The longest of the sites, written ``host/path``, that covers a page; NULL if none does."""
    found = F.lit(None).cast("string")
    for site in sorted(sites, key=len):
        site_host, slash, site_path = site.partition("/")
        fits = ((host == site_host) | host.endswith("." + site_host)) & path.startswith(slash + site_path)
        found = F.when(fits, site).otherwise(found)
    return found


def _levels(host: Column) -> tuple[Column, Column]:
    """Registered domain and public suffix of a host name."""
    parts = F.split(host, r"\.")
    country = (F.length(F.get(parts, F.size(parts) - 1)) == 2) & F.get(parts, F.size(parts) - 2).isin(*SECOND_LEVELS)
    return F.when(country, F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2)), F.when(
        country, F.substring_index(host, ".", -2)
    ).otherwise(F.substring_index(host, ".", -1))


def _pull(groups: DataFrame) -> Column:
    """Prior strength, in outcomes, for groups with ``n`` outcomes of which ``bad`` are bad.

    Two pages of one group agree more often than two pages at random; that excess
    is the correlation within groups, and a beta prior of strength s has 1 / (s + 1).
    """
    pairs, mean = F.sum(F.col("n") * (F.col("n") - 1.0)), F.sum("bad") / F.sum("n")
    both_bad = F.sum(F.col("bad") * (F.col("bad") - 1.0)) / pairs
    excess = F.when((pairs > 0) & (mean > 0) & (mean < 1), (both_bad - mean * mean) / (mean * (1 - mean)))
    return 1 / F.greatest(F.lit(0.001), F.least(F.lit(0.9), F.coalesce(excess, F.lit(0.1)))) - 1


def host_reputations(outcomes: DataFrame, sureness: float = 2.0) -> DataFrame:
    """(host, n, bad, bad_share, bad_at_least) from rows (host, bad); ``bad`` is NULL where the outcome is unknown.

    ``bad_at_least`` lies ``sureness`` standard deviations below the posterior mean.
    """
    domain, suffix = _levels(F.col("host"))
    hosts = settled(outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum(F.col("bad").cast("long")), F.lit(0)).alias("bad")).select("*", domain.alias("domain"), suffix.alias("suffix")))
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = hosts.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    pull = {name: table.agg(_pull(table)).first()[0] for name, table in (("suffix", suffixes), ("domain", domains), ("host", hosts))}
    n, bad = hosts.agg(F.sum("n"), F.sum("bad")).first()
    overall = (bad or 0) / n if n else 0.0

    def shrunk(prior: Column, level: str) -> Column:
        return (prior * pull[level] + F.col("bad")) / (F.col("n") + pull[level])

    of_suffix = suffixes.select("suffix", shrunk(F.lit(overall), "suffix").alias("suffix_share"))
    of_domain = domains.join(of_suffix, "suffix").select("domain", shrunk(F.col("suffix_share"), "domain").alias("domain_share"))
    share, weight = F.col("bad_share"), F.col("n") + pull["host"]
    return (
        hosts.join(of_domain, "domain")
        .withColumn("bad_share", shrunk(F.col("domain_share"), "host"))
        .select("host", "n", "bad", "bad_share", (share - sureness * F.sqrt(share * (1 - share) / (weight + 1))).alias("bad_at_least"))
    )


def judge(pages: DataFrame, outcome: Column, rules: dict[str, str], limit: float = 0.5) -> DataFrame:
    """Every page as ``row``, with ``host``, ``path``, ``rule``, ``bad_at_least`` and ``verdict``.

    ``outcome`` is a boolean column of ``pages``: was the page bad, NULL if unknown.
    ``rules`` maps sites (``host/path``) to verdicts and goes before reputation.
    """
    split = pages.select(F.struct("*").alias("row"), url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), outcome.alias("outcome"))
    known = host_reputations(split.select("host", F.col("outcome").alias("bad"))).select("host", "bad_at_least")
    verdict = F.when(F.col("bad_at_least") > limit, "block").otherwise("allow")
    for site, decided in rules.items():
        verdict = F.when(F.col("rule") == site, decided).otherwise(verdict)
    return (
        split.withColumn("rule", matching_rule(F.col("host"), F.col("path"), list(rules)))
        .join(known, "host", "left")
        .select("row", "host", "path", "rule", "bad_at_least", verdict.alias("verdict"))
    )
