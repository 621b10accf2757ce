"""Test URL filter rules and trust propagation. All hosts and links are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from awardlake.llm import queries
from awardlake.llm.url_filters import (
    apply_rules,
    extract_host_links,
    classify_urls,
    propagate_trust,
    create_rules_table,
)
from tests.llm.support import (
    PAGES_SCHEMA,
    to_sorted_tuples,
    get_physical_plan,
    table,
    write_corpus,
)

CASES = {
    "https://WWW.Example.com/en/a?x=/y#z": (
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://example.com": ("example.com", "", None, None),
    "http://example.com?/en/": ("example.com", "", None, None),
    "http://example.com:80/en/": ("example.com:80", "/en/", None, None),
    "x://a.net/es/1\n2://b.com/": ("a.net", "/es/1\n2://b.com/", "net/es/", "block"),
    "://net/fr/": ("net", "/fr/", "net/fr/", "block"),
    "http://a.net/fr": ("a.net", "/fr", None, None),
    "http://ÄB.org/": ("Äb.org", "/", None, None),
    "http://" + "a." * 50_000 + "com/": ("a." * 50_000 + "com", "/", "com/", "allow"),
    "example.com/en/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def make_html_links(*hosts: str) -> str:
    return "".join(f'<a href="https://{host}/x">x</a>' for host in hosts)


def test_longest_matching_rule_takes_precedence(spark):
    pages_df = table(
        spark, [(page_id, url, None) for page_id, url in enumerate(CASES)], PAGES_SCHEMA
    )
    result = apply_rules(
        pages_df.withColumn("host", F.lit("mine")),
        create_rules_table(spark, queries.URL_RULES),
    )
    assert to_sorted_tuples(result) == to_sorted_tuples(
        (page_id, *expected) for page_id, expected in enumerate(CASES.values())
    )
    assert "Python" not in get_physical_plan(result)


def test_block_rule_takes_precedence_on_equal_length(spark):
    rules_df = create_rules_table(
        spark, [("allow", "a.org", "/"), ("block", "org", "/xy"), ("block", None, "/")]
    )
    result = apply_rules(
        table(spark, [(1, "http://a.org/xyz", "")], PAGES_SCHEMA), rules_df
    )
    assert result.first().verdict == "block"


def test_extracts_only_anchor_links_to_other_hosts(spark):
    html = """<A class=x HREF='//B.org?q'>b</A> <a href=http://c.org>c</a> <a href="/own">own</a>
        <a href="https://a.org/">self</a> <img src="https://d.org/i"> <a data-href="https://e.org/">"""
    pages_df = table(
        spark,
        [(1, "http://a.org/", html), (2, "http://a.org/2", html), (3, None, html)],
        PAGES_SCHEMA,
    )
    assert to_sorted_tuples(extract_host_links(pages_df)) == [
        ("a.org", "b.org"),
        ("a.org", "c.org"),
    ]


def test_trust_scores_solve_pagerank_equations(spark):
    rng = np.random.RandomState(0)
    n_hosts = 12
    damping = 0.5
    adjacency = (rng.rand(n_hosts, n_hosts) < 0.2) & ~np.eye(n_hosts, dtype=bool)
    seed_scores = np.zeros((2, n_hosts))
    seed_scores[0, :2], seed_scores[1, 2:4] = (1, 0.5), (1, 0.25)
    links_df = table(
        spark,
        [tuple(map(str, link)) for link in np.argwhere(adjacency)],
        "source string, target string",
    )
    seeds_df = table(
        spark,
        [(str(host), *seed_scores[:, host]) for host in range(4)],
        "host string, trust double, distrust double",
    )

    actual = np.zeros((2, n_hosts))
    for host, *scores in propagate_trust(
        links_df, seeds_df, damping, tolerance=2e-3
    ).collect():
        actual[:, int(host)] = scores
    for scores, seed, opposing_seed, edges in zip(
        actual, seed_scores, seed_scores[::-1], (adjacency, adjacency.T)
    ):
        transitions = (
            (1 - opposing_seed[:, None])
            * edges
            / np.maximum(edges.sum(1, keepdims=True), 1)
        )
        assert scores == pytest.approx(
            np.linalg.solve(np.eye(n_hosts) - damping * transitions.T, seed), abs=0.01
        )


def test_url_verdicts_query_converges_on_large_graph_and_blocks_host_behind_link_farm(
    spark, tmp_path
):
    rng = np.random.RandomState(1)
    farm_hosts = [f"farm{index}.org" for index in range(1000)]
    site_hosts = [
        f"site{index}.{rng.choice(['com', 'net', *['org'] * 18])}"
        for index in range(2000)
    ]
    links = {
        "spam.net": [],
        "behind.org": farm_hosts,
        **dict.fromkeys(farm_hosts, ["spam.net"]),
    }
    links |= {
        host: sorted(set(rng.choice(site_hosts, rng.choice([0, 0, 1, 3]))) - {host})
        for host in site_hosts
    }
    rows = [
        (page_id, f"http://{host}/es/", make_html_links(*links[host]))
        for page_id, host in enumerate(links)
    ]
    verdicts = queries.url_verdicts(
        spark, write_corpus(tmp_path, pages=table(spark, rows, PAGES_SCHEMA))
    )
    verdicts = verdicts.orderBy("page_id").collect()

    adjacency = np.zeros((len(links), len(links)))
    host_index = {host: index for index, host in enumerate(links)}
    for host, targets in links.items():
        adjacency[host_index[host], [host_index[target] for target in targets]] = 1
    seed_scores = np.array(
        [[host.endswith(domain) for host in links] for domain in ("com", "net")], float
    )
    expected_scores = []
    for seed, opposing_seed, edges in zip(
        seed_scores, seed_scores[::-1], (adjacency, adjacency.T)
    ):
        transitions = (
            (1 - opposing_seed[:, None])
            * edges
            / np.maximum(edges.sum(1, keepdims=True), 1)
        )
        expected_scores.append(
            np.linalg.solve(np.eye(len(links)) - 0.85 * transitions.T, seed)
        )
    trust, distrust = expected_scores

    assert (
        np.abs(
            np.array([(row.trust, row.distrust) for row in verdicts]).T
            - expected_scores
        ).sum()
        < 1e-3
    )
    is_blocked = np.where(
        seed_scores.any(axis=0), seed_scores[1], (distrust >= 0.5) & (distrust > trust)
    )
    assert [row.verdict == "block" for row in verdicts] == is_blocked.tolist()
    assert verdicts[host_index["behind.org"]].verdict == "block"


def test_falls_back_to_link_scores_when_no_rule_matches(spark):
    rows = [
        (1, "http://good.org/", make_html_links("friend.org")),
        (2, "http://spam.org/", ""),
        (3, "http://farm.org/", make_html_links("spam.org")),
        (4, "http://feeder.org/", make_html_links("farm.org")),
        (5, "http://scam.org/", None),
        (6, "http://friend.org/", make_html_links("scam.org")),
        (7, "http://unknown.org/", make_html_links("good.org")),
        (7, "http://unknown.org/", make_html_links("good.org")),
        (None, None, None),
    ]
    rules_df = create_rules_table(
        spark,
        [
            ("allow", "good.org", "/"),
            ("block", "spam.org", "/"),
            ("block", "scam.org", "/"),
        ],
    )
    verdicts = classify_urls(
        table(spark, rows, PAGES_SCHEMA).withColumn("trust", F.lit("mine")), rules_df
    ).collect()
    assert len(verdicts) == len(rows)
    assert sorted(row.page_id for row in verdicts if row.verdict == "block") == [
        2,
        3,
        4,
        5,
    ]


def test_empty_pages_and_rules_return_no_rows(spark):
    assert (
        classify_urls(
            table(spark, [], PAGES_SCHEMA), create_rules_table(spark, [])
        ).collect()
        == []
    )


def test_url_verdicts_query_classifies_every_page(spark, data_dir):
    verdicts = queries.url_verdicts(spark, data_dir).collect()
    verdict_by_rule = {
        host + path: verdict for verdict, host, path in queries.URL_RULES
    }
    assert len(verdicts) == spark.read.parquet(f"{data_dir}/pages.parquet").count()
    assert all(row.verdict == verdict_by_rule[row.rule] for row in verdicts if row.rule)
    assert {row.verdict for row in verdicts} == {"allow", "block"}
