"""Tests for URL rules and trust propagation. All hosts are fictitious."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from foliowatch.llm.queries import URL_RULES
from foliowatch.llm.urls import UrlPolicy, classify_urls
from foliowatch.llm.urls.link_graph import extract_host_links, propagate_trust_scores
from tests.llm.brute_force import compute_personalised_pagerank
from tests.llm.made_up import collect, sort_nulls_last, table, with_clashing_columns


def pages(spark, rows):
    return with_clashing_columns(
        table(
            spark,
            {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
            rows,
        )
    )


def seeds(spark, rows):
    return table(spark, {"host": pa.string(), "signal": pa.string()}, rows)


def test_rules_on_edge_case_urls(spark):
    cases = [
        (
            "http://A.Example.NET/en/x?q=/de/",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://planet/x", "planet", "/x", None, "allow"),
        ("http://bare.net#/x", "bare.net", "", None, "allow"),
        (
            "x://É.org/fr/a://b.net/\nc",
            "É.org",
            "/fr/a://b.net/\nc",
            "org/fr/",
            "allow",
        ),
        (
            "http://example.com/de/" + "x" * 100_000,
            "example.com",
            "/de/" + "x" * 100_000,
            "example.com/de/",
            "block",
        ),
        ("example.net/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    cases_with_ids = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    classified_df = classify_urls(
        pages(spark, [(page_id, case[0], None) for page_id, case in cases_with_ids]),
        UrlPolicy(URL_RULES),
    )
    expected = sort_nulls_last((page_id, *case[1:]) for page_id, case in cases_with_ids)
    assert (
        collect(classified_df, "page_id", "host", "path", "rule", "verdict") == expected
    )


def test_extracts_only_external_links_without_nofollow(spark):
    html = """<A class=x HREF='HTTPS://B.example/p'>b</A><a href=//c.example>c</a><a href="//c.example?again">c</a>
        <a href="/local//path">x</a><a href="http://a.example/self">x</a><img src="http://d.example/">
        <a rel="external nofollow" href="http://e.example/">x</a>"""
    links = extract_host_links(
        pages(spark, [(1, "http://a.example/", html), (2, None, html)])
    )
    assert collect(links, "src", "dst") == [
        ("a.example", "b.example"),
        ("a.example", "c.example"),
    ]


@pytest.mark.parametrize("lot_links", [2, 1024])
def test_scores_match_pagerank_regardless_of_hub_splitting(
    spark, as_if_large, lot_links
):
    rng = random.Random(0)
    hosts = [f"h{i}" for i in range(40)]
    links = {tuple(rng.sample(hosts, 2)) for _ in range(45)} | {
        (host, "h0") for host in hosts[1::3]
    }
    seeds_df = seeds(
        spark, [("h1", "trust"), ("h4", "trust"), ("h4", "trust"), ("h0", "distrust")]
    )
    graph = table(spark, {"src": pa.string(), "dst": pa.string()}, links)
    scores = propagate_trust_scores(
        graph, seeds_df, tolerance=0.01, lot_links=lot_links
    )
    actual = {host: (trust, distrust) for host, trust, distrust in scores.collect()}
    trust = compute_personalised_pagerank(hosts, links, {"h1", "h4"})
    distrust = compute_personalised_pagerank(
        hosts, {(dst, src) for src, dst in links}, {"h0"}
    )
    for host in hosts:
        assert actual.get(host, (0, 0)) == pytest.approx(
            (trust[host], distrust[host]), abs=0.01
        )


def test_scores_from_many_seeds_propagate_to_end_of_long_chain(spark):
    seed_hosts = [f"casino{i}" for i in range(40)]
    chain = [f"h{i}" for i in range(22)]
    links = {*((chain[0], host) for host in seed_hosts), *zip(chain[1:], chain)}
    seeds_df = seeds(spark, [(host, "distrust") for host in seed_hosts])
    scores = propagate_trust_scores(
        table(spark, {"src": pa.string(), "dst": pa.string()}, links), seeds_df
    )
    expected = compute_personalised_pagerank(
        seed_hosts + chain, {(dst, src) for src, dst in links}, set(seed_hosts)
    )
    assert dict(collect(scores, "host", "distrust")) == pytest.approx(expected)
    assert expected[chain[-1]] > UrlPolicy.min_distrust


def make_linked_pages(spark, links):
    targets = [(0, f"http://{dst}/", "") for _, dst in links]
    return pages(
        spark,
        [(0, f"http://{src}/", f'<a href="//{dst}">') for src, dst in links] + targets,
    )


def test_small_contributions_accumulate_after_hub_fan_out(spark):
    farm_hosts, fan_hosts = (
        [f"{prefix}{i}" for i in range(1200)] for prefix in ("farm", "fan")
    )
    links = [
        link for host in farm_hosts for link in [("owner", host), (host, "casino")]
    ]
    links += [
        link for host in fan_hosts for link in [("library", host), (host, "author")]
    ]
    classified_df = classify_urls(
        make_linked_pages(spark, links),
        UrlPolicy(),
        seeds(spark, [("library", "trust")]),
    )
    actual = collect(
        classified_df.filter("host IN ('author', 'owner')").distinct(),
        "host",
        "verdict",
        "trust",
        "distrust",
    )
    expected_score = pytest.approx(0.15 * 0.85**2)
    assert actual == [
        ("author", "allow", expected_score, 0),
        ("owner", "block", 0, expected_score),
    ]


def test_residual_within_tolerance_propagates_if_it_can_change_a_verdict(spark):
    links = [
        *((f"farm{i}", "casino") for i in range(1200)),
        ("near", "farm0"),
        ("owner", "near"),
    ]
    links += [("owner", f"farm{i}") for i in range(1, 554)]
    classified_df = (
        classify_urls(make_linked_pages(spark, links), UrlPolicy())
        .filter("host = 'owner'")
        .distinct()
    )
    distrust_per_farm = 0.15 * 0.85**2 / 1200
    assert 553 * distrust_per_farm < UrlPolicy.min_distrust
    assert collect(classified_df, "verdict", "distrust") == [
        ("block", pytest.approx(553.85 * distrust_per_farm))
    ]


@pytest.mark.parametrize("options", [{"damping": 1.0}, {"tolerance": 0.0}])
def test_rejects_non_convergent_settings(spark, options):
    with pytest.raises(ValueError):
        propagate_trust_scores(
            extract_host_links(pages(spark, [])), seeds(spark, []), **options
        )


def test_distrust_propagates_along_backlinks_unless_outweighed_by_trust(spark):
    outlinks = {
        "casino.example": ["victim.example"],
        "feeder.example": ["casino.example"],
        "far.example": ["feeder.example"],
        "victim.example": [],
        "library.example": ["reporter.example"],
        "reporter.example": ["listed.example"],
        "tout.example": ["listed.example"],
    }
    rows = [
        (0, f"http://{host}/", "".join(f'<a href="//{dst}">' for dst in targets))
        for host, targets in outlinks.items()
    ]
    seeds_df = seeds(
        spark,
        [("library.example", "trust"), ("listed.example", "distrust"), (None, None)],
    )
    blocked_df = classify_urls(pages(spark, rows), UrlPolicy(), seeds_df).filter(
        "verdict = 'block'"
    )
    assert collect(blocked_df, "host") == [
        ("casino.example",),
        ("far.example",),
        ("feeder.example",),
        ("tout.example",),
    ]


def test_empty_table(spark):
    assert classify_urls(pages(spark, []), UrlPolicy(blocked_words=())).collect() == []
