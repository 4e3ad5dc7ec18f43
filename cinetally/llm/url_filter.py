"""URL filtering based on explicit allow/block rules and host reputation.

Reputation is the fraction of a host's pages that are bad, estimated with a hierarchical empirical
Bayes model: host, registered domain, suffix and whole crawl. Each level is beta-binomial around its
parent, with the dispersion fitted to the labels. Hosts with few labels are therefore shrunk towards
their parent, while hosts with many are scored mostly on their own labels.

URLs that are null or lack ``://`` get an empty host and path, match no rule, and share a single
reputation score. Every row gets a verdict, including duplicates and rows with a null id. Extra
columns are ignored. Empty input produces empty output.
"""

from collections.abc import Sequence
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    substring_index,
    try_divide,
    when,
)

from cinetally.llm.documents import ascii_lower
from cinetally.operators.joins import lookup_join
from cinetally.sources.scratch import checkpoint

# Common two-label public suffixes. For all other hosts, the suffix is the last label.
TWO_LABEL_SUFFIXES = tuple(
    "ac.jp ac.uk blogspot.com co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn "
    "com.mx com.tr edu.au github.io gov.uk net.au org.au org.uk".split()
)

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_HIERARCHY_LEVELS = ("site", "domain", "suffix", "crawl")
# Bounds on the prior strength, as page pseudo-counts, so enough labels always outweigh the prior.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 200.0


class Rule(NamedTuple):
    """An ``allow`` or ``block`` rule matching a host, its subdomains and a path prefix."""

    verdict: str
    host: str
    path: str = ""


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    max_bad_share: float = 0.5,
    confidence: float = 0.95,
    suffixes: Sequence[str] = TWO_LABEL_SUFFIXES,
) -> DataFrame:
    """Assign a verdict to each row of ``page_id``, ``url`` and ``bad`` (null if unlabelled).

    Returns ``page_id, host, path, rule, verdict, bad_share, bad_share_bound``. The longest matching
    rule applies, with ties broken by rule order. If no rule matches, a page is blocked when its
    host's share of bad pages exceeds ``max_bad_share`` at the given ``confidence`` level.
    """
    host = ascii_lower(regexp_extract(coalesce("url", lit("")), _URL_PATTERN, 1))
    path = regexp_extract(coalesce("url", lit("")), _URL_PATTERN, 2)
    parsed = pages.select("page_id", "bad", host.alias("host"), path.alias("path"))
    # Strip user info, port and trailing dot so that these variants map to the same site.
    parsed = parsed.withColumn("site", regexp_replace("host", r"^.*@|\.?(:\d*)?$", ""))
    sites = compute_site_reputation(parsed, confidence, suffixes)

    rule = _match_longest_rule(rules)
    reputation_verdict = when(
        col("bad_share_bound") > max_bad_share, "block"
    ).otherwise("allow")
    return lookup_join(parsed.drop("bad"), sites, ["site"], "pages").select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        coalesce(rule["verdict"], reputation_verdict).alias("verdict"),
        "bad_share",
        "bad_share_bound",
    )


def compute_site_reputation(
    pages: DataFrame,
    confidence: float = 0.95,
    suffixes: Sequence[str] = TWO_LABEL_SUFFIXES,
) -> DataFrame:
    """Return a checkpointed table of ``site``, ``pages``, ``bad_share`` and its lower bound.

    Label counts are first aggregated bottom-up. Pages of the same child are correlated, so they are
    down-weighted in the parent, which keeps one huge site from dominating its domain. A top-down
    pass then uses the parent's leave-one-out estimate as each child's prior.
    """
    level = checkpoint(
        pages.groupBy("site")
        .agg(
            count("*").alias("pages"),
            count("bad").alias("n"),
            count_if("bad").alias("k"),
        )
        .withColumns(_site_ancestor_columns(suffixes))
    )
    child_levels = []
    for depth in range(1, len(_HIERARCHY_LEVELS)):
        strength = estimate_prior_strength(level, _HIERARCHY_LEVELS[depth])
        weight = (strength + 1) / (strength + col("n"))
        level = level.withColumns(
            {"n_up": col("n") * weight, "k_up": col("k") * weight}
        )
        child_levels.append((level, _HIERARCHY_LEVELS[depth], strength))
        aggs = [
            count("*").alias("children"),
            F.sum("n_up").alias("n"),
            F.sum("k_up").alias("k"),
        ]
        level = checkpoint(level.groupBy(*_HIERARCHY_LEVELS[depth:]).agg(*aggs))

    level = level.withColumns({"alpha": col("k") + 0.5, "mass": col("n") + 1})
    for children, parent_col, strength in reversed(child_levels):
        parents = level.select(
            parent_col, col("children").alias("siblings"), "alpha", "mass"
        )
        prior_mean = (col("alpha") - col("k_up")) / (col("mass") - col("n_up"))
        posterior = {
            "alpha": strength * prior_mean + col("k"),
            "mass": strength + col("n"),
        }
        joined = lookup_join(children, parents, [parent_col], "siblings")
        level = checkpoint(joined.withColumns(posterior))
    lower_bound = beta_lower_bound(col("alpha"), col("mass") - col("alpha"), confidence)
    return level.select(
        "site",
        "pages",
        F.round(col("alpha") / col("mass"), 9).alias("bad_share"),
        F.round(lower_bound, 9).alias("bad_share_bound"),
    )


def estimate_prior_strength(children: DataFrame, parent_col: str) -> float:
    """Estimate the parent prior's pseudo-count from children with ``k`` bad pages out of ``n``.

    Uses the method of moments: the more overdispersed the siblings, the weaker the prior.
    """
    n = col("n").cast("double")
    k = col("k").cast("double")
    rate, dof = F.sum(k) / F.sum(n), count("*") - 1
    chi_squared = try_divide(F.sum(k * k / n) - F.sum(k) * rate, rate * (1 - rate))
    parent_stats = (
        children.filter(n > 0)
        .groupBy(parent_col)
        .agg(
            (chi_squared - dof).alias("excess"),
            (F.sum(n) - F.sum(n * n) / F.sum(n) - dof).alias("exposure"),
        )
    )
    excess, exposure = (
        parent_stats.dropna().agg(F.sum("excess"), F.sum("exposure")).first()
    )
    if exposure is None or exposure < 1:
        return _WEAKEST_PRIOR
    correlation = max(excess / exposure, 1 / (_STRONGEST_PRIOR + 1))
    return max(1 / correlation - 1, _WEAKEST_PRIOR)


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Return the one-sided lower bound of a beta distribution, using Paulson's approximation.

    The approximation breaks down for parameters near zero, where the result errs on the low side.
    """
    z = NormalDist().inv_cdf(confidence)
    beta = greatest(beta, lit(0.5))
    var_a, var_b = 1 / (9 * alpha), 1 / (9 * beta)
    mean_a, mean_b = 1 - var_a, 1 - var_b
    margin = mean_a * mean_a - z * z * var_a
    root = margin / (
        mean_a * mean_b + z * sqrt(margin * var_b + mean_b * mean_b * var_a)
    )
    odds = F.pow(root, 3) * alpha / beta
    return when(mean_a > z * sqrt(var_a), odds / (1 + odds)).otherwise(0.0)


def _site_ancestor_columns(suffixes: Sequence[str]) -> dict[str, Column]:
    """Build the ``domain``, ``suffix`` and ``crawl`` columns. An IP address is its own domain."""
    tld, last_two, last_three = (substring_index("site", ".", -n) for n in (1, 2, 3))
    is_ip_address = col("site").rlike(r"^(\[.*\]|[0-9.]+)$")
    has_two_label_suffix = last_two.isin(list(suffixes))
    domain = when(has_two_label_suffix, last_three).otherwise(last_two)
    return {
        "domain": when(is_ip_address, concat(lit("/"), "site")).otherwise(domain),
        "suffix": when(is_ip_address, "/")
        .when(has_two_label_suffix, last_two)
        .otherwise(tld),
        "crawl": lit(""),
    }


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest rule matching host and path, or null."""
    branches = []
    for verdict, host, path in sorted(
        rules, key=lambda rule: -len(rule.host + rule.path)
    ):
        if verdict not in ("allow", "block"):
            raise ValueError(f"A rule must allow or block, not {verdict!r}")
        host_matches = (col("host") == host) | col("host").endswith(f".{host}")
        result = struct(lit(host + path).alias("name"), lit(verdict).alias("verdict"))
        branches.append(when(host_matches & col("path").startswith(path), result))
    return coalesce(*branches, lit(None).cast("struct<name: string, verdict: string>"))
