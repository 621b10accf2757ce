"""URL filtering based on rules and the link graph, using only DataFrame functions.

Rules classify the pages they match and seed the host link graph. Trust propagates forward along
links from allowed hosts (Gyöngyi et al., TrustRank, 2004), and distrust backward from blocked
hosts (Krishnan and Raj, Anti-TrustRank, 2006). Pages that match no rule inherit their host's verdict.

A null URL, or one without ``://``, has an empty host and path; it matches no rule, is excluded from
the graph and is allowed. Null HTML has no links, and long HTML is not truncated. Duplicate rows
are each classified. Extra columns are ignored, and empty input produces empty output.
"""

import string
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from awardlake.sources.scratch import materialize_lookup_table, materialize

ALLOW, BLOCK = "allow", "block"
TRUST, DISTRUST = "trust", "distrust"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*+=\s*+["']?(?:https?:)?//([^/?#"'\s<>]++)"""
)


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _extract_host() -> Column:
    return _ascii_lower(F.regexp_extract(F.coalesce("url", F.lit("")), _URL_PATTERN, 1))


def create_rules_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Build the rules DataFrame for ``classify_urls`` from a short list of (verdict, host, path) tuples."""
    rules_array = F.array(*[F.struct(*map(F.lit, rule)) for rule in rules])
    return spark.range(1).select(
        F.inline(
            rules_array.cast("array<struct<verdict:string,host:string,path:string>>")
        )
    )


def _rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the ``rules`` for each host and its parent domains, longest first."""
    domain = _ascii_lower(F.col("host"))
    name = F.concat(domain, "path").alias("name")
    rule = F.struct(
        F.length(name), F.col("verdict") == BLOCK, name, "path", "verdict"
    ).alias("rule")
    domain_rules = rules.dropna(subset=["verdict", "host", "path"]).select(
        domain.alias("domain"), rule
    )
    domain_rules = materialize_lookup_table(
        domain_rules.filter("domain <> ''").distinct(), "url-rules"
    )
    max_depth = (
        domain_rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    )
    domains = F.array_distinct(
        F.array(*[F.substring_index("host", ".", -n) for n in range(1, max_depth + 1)])
    )
    matched = hosts.select("host", F.explode(domains).alias("domain")).join(
        domain_rules, "domain"
    )
    return matched.groupBy("host").agg(
        F.sort_array(F.collect_list("rule"), asc=False).alias("rules")
    )


def apply_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, and the matching ``rule`` and ``verdict`` (null if unmatched).

    A rule matches pages on its host or any subdomain whose path starts with the rule's path. The
    longest rule takes precedence, and block rules win ties. Rules with a null field are ignored.
    """
    path = F.regexp_extract(F.coalesce("url", F.lit("")), _URL_PATTERN, 2)
    parsed_urls = pages.select(
        "page_id", _extract_host().alias("host"), path.alias("path")
    )
    host_rules = materialize_lookup_table(
        _rules_by_host(parsed_urls.select("host").distinct(), rules), "host-rules"
    )
    best_match = F.get(
        F.filter("rules", lambda rule: F.col("path").startswith(rule["path"])), 0
    )
    return parsed_urls.join(host_rules, "host", "left").select(
        "page_id",
        "host",
        "path",
        best_match["name"].alias("rule"),
        best_match["verdict"].alias("verdict"),
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return the distinct (``source``, ``target``) links between hosts, excluding self-links."""
    targets = F.array_distinct(
        F.regexp_extract_all("html", F.lit(_LINKED_HOST_PATTERN), 1)
    )
    links = pages.select(
        _extract_host().alias("source"), F.explode(targets).alias("target")
    )
    return (
        links.withColumn("target", _ascii_lower(F.col("target")))
        .filter("source NOT IN ('', target)")
        .distinct()
    )


def propagate_trust(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Run personalised PageRank, propagating ``trust`` forward along ``links`` and ``distrust`` backward.

    ``seeds`` gives each ``host`` an initial ``trust`` and ``distrust`` from 0 to 1. A host's score is
    its seed value plus ``damping`` times the scores its neighbours split evenly among their links.
    A host propagates each score scaled by one minus its opposite seed value, so linking to a trusted
    host is not penalised. Each iteration propagates only the previous iteration's delta, until the
    residual can add no more than ``tolerance`` to the total score across all hosts.
    """
    edges_expr = f"stack(2, '{TRUST}', source, target, '{DISTRUST}', target, source) AS (walk, host, next)"
    edges = materialize(links, "links").selectExpr(edges_expr)
    seeds_expr = f"stack(2, '{TRUST}', trust, distrust, '{DISTRUST}', distrust, trust) AS (walk, mass, held)"
    seed_scores = materialize(seeds.selectExpr("host", seeds_expr), "seeds")
    degrees = edges.groupBy("walk", "host").agg(F.count("*").alias("degree"))
    edge_weight = (
        damping * (1 - F.coalesce("held", F.lit(0.0))) / F.col("degree")
    ).alias("share")
    out_weights = (
        degrees.join(seed_scores, ["walk", "host"], "left")
        .select("walk", "host", edge_weight)
        .filter("share > 0")
    )
    weighted_edges = materialize(
        edges.join(materialize_lookup_table(out_weights, "outlets"), ["walk", "host"]),
        "edges",
    )

    deltas = [
        materialize_lookup_table(seed_scores.filter("mass > 0").drop("held"), "arrived")
    ]
    while True:
        contributions = weighted_edges.join(deltas[-1], ["walk", "host"]).groupBy(
            F.col("next").alias("host"), "walk"
        )
        deltas.append(
            materialize_lookup_table(
                contributions.agg(F.sum(F.col("mass") * F.col("share")).alias("mass")),
                "arrived",
            )
        )
        (residual,) = deltas[-1].agg(F.sum("mass")).first()
        if (residual or 0) * damping <= tolerance * (1 - damping):
            break
    scores = [
        F.sum(F.when(F.col("walk") == score_name, F.col("mass")).otherwise(0)).alias(
            score_name
        )
        for score_name in (TRUST, DISTRUST)
    ]
    return reduce(DataFrame.unionByName, deltas).groupBy("host").agg(*scores)


def classify_urls(
    pages: DataFrame, rules: DataFrame, min_distrust: float = 0.5, **propagation_options
) -> DataFrame:
    """Return the ``apply_rules`` columns with null verdicts filled in, plus the host's trust and distrust.

    Each host is seeded with the fractions of its pages that the rules allow and block. A host is
    blocked if its ``distrust`` is at least ``min_distrust`` and exceeds its ``trust``.
    """
    rule_results = materialize(apply_rules(pages, rules), "ruled-pages")
    seed_aggs = [
        F.avg(F.col("verdict").eqNullSafe(verdict).cast("double")).alias(score_name)
        for verdict, score_name in ((ALLOW, TRUST), (BLOCK, DISTRUST))
    ]
    host_scores = materialize_lookup_table(
        propagate_trust(
            extract_host_links(pages),
            rule_results.groupBy("host").agg(*seed_aggs),
            **propagation_options,
        ),
        "hosts",
    )
    scored = rule_results.join(host_scores, "host", "left").fillna(
        0.0, [TRUST, DISTRUST]
    )
    is_distrusted = (F.col(DISTRUST) >= min_distrust) & (F.col(DISTRUST) > F.col(TRUST))
    verdict = F.coalesce("verdict", F.when(is_distrusted, BLOCK).otherwise(ALLOW))
    return scored.select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), TRUST, DISTRUST
    )
