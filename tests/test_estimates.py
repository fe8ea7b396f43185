"""Estimating jobs checked against exact answers computed by brute force in Python over
the same tables: distinct counts, heavy hitters, lag quantiles and communities."""

from __future__ import annotations

import json
import math
import random
from collections import Counter, defaultdict

import duckdb
import pytest

from rollcall.operators.bipartite import linked_paths
from rollcall.operators.communities import group_communities
from rollcall.plans import insights, trends


@pytest.fixture(scope="module")
def index_rows(data_root):
    con = duckdb.connect()
    return con.sql(
        f"SELECT \"group\".group_id, \"group\".group_country, member.member_id, response "
        f"FROM read_parquet('{data_root}/sf0.01/rsvp_index.parquet')").fetchall()


def test_distinct_members_by_group_within_five_percent(spark, data_root, index_rows):
    exact = defaultdict(set)
    for group_id, _, member_id, _ in index_rows:
        exact[group_id].add(member_id)
    got = {r.group_id: r.members_est for r in
           insights.approx_distinct_members_by_group(spark, f"{data_root}/sf0.01").collect()}
    assert set(got) == set(exact)
    for g, members in exact.items():
        assert abs(got[g] - len(members)) <= 0.05 * len(members)


def test_distinct_members_by_country_within_five_percent(spark, data_root, index_rows):
    exact = defaultdict(set)
    for _, country, member_id, _ in index_rows:
        exact[country or ""].add(member_id)
    got = {r.country: r.members_est for r in
           insights.approx_distinct_members_by_country(spark, f"{data_root}/sf0.01").collect()}
    assert set(got) == set(exact)
    for c, members in exact.items():
        assert abs(got[c] - len(members)) <= 0.05 * len(members)


def test_heavy_hitters_meet_share_bounds(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    exact = Counter(r.topic_name for r in trends.topic_mentions(spark, data_dir).collect())
    total = sum(exact.values())
    got = {r.topic_name: r.mentions_est for r in
           insights.approx_topic_heavy_hitters(spark, data_dir).collect()}
    for topic, n in exact.items():
        if n / total >= 0.015:
            assert topic in got
    for topic, est in got.items():
        assert exact[topic] / total >= 0.005
        assert abs(est - exact[topic]) <= 0.05 * exact[topic]


def _union_find_communities(index_rows, min_shared=2):
    groups = {g for g, _, _, _ in index_rows}
    yes_members = defaultdict(set)
    for g, _, m, response in index_rows:
        if response == "yes":
            yes_members[g].add(m)
    parent = {g: g for g in groups}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    ordered = sorted(yes_members)
    for i, a in enumerate(ordered):
        for b in ordered[i + 1:]:
            if len(yes_members[a] & yes_members[b]) >= min_shared:
                ra, rb = find(a), find(b)
                parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for g in groups:
        members[find(g)].append(g)
    return {g: (min(c), len(c)) for c in members.values() for g in c}


def test_communities_match_union_find(spark, data_root, index_rows):
    want = _union_find_communities(index_rows)
    got = {r.group_id: (r.community, r.size) for r in
           insights.group_member_communities(spark, f"{data_root}/sf0.01").collect()}
    assert got == want


@pytest.mark.parametrize("seed", range(3))
def test_paths_find_shared_groups_without_pairing_all(spark, seed):
    """Members and groups of very different size: components are exact, and the paths made stay within the
    sum, over links, of the smaller number of links of their two nodes."""
    rng = random.Random(seed)
    members = [(m, rng.choice([1, 2, 3, 40])) for m in range(120)] + [(120, 150), (121, 150)]
    links = {(m, min(int(rng.paretovariate(0.4)) - 1, 199)) for m, n in members for _ in range(n)}
    rows = [(g, None, m, "yes") for m, g in links]
    archive = spark.createDataFrame([(r, (m,), (g,)) for g, _, m, r in rows],
                                    "response string, member struct<member_id: long>, group struct<group_id: long>")
    got = {r.group_id: (r.community, r.size) for r in group_communities(archive).collect()}
    assert got == _union_find_communities(rows)
    degree = {side: Counter(link[side] for link in links) for side in (0, 1)}
    bound = sum(min(degree[0][m], degree[1][g]) for m, g in links)
    assert linked_paths(spark.createDataFrame(list(links), "member long, group long")).count() <= bound
