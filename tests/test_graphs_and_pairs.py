"""Test connected components, shortest paths and pair generation against brute-force results."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations, product

from arrears.operators import graph, pairs
from arrears.sources.scratch import materialize
from tests.compare import assert_same_rows, collect_rows
from tests.test_plans import get_shuffle_keys


def frame(spark, rows, schema):
    return materialize(spark.createDataFrame(rows, schema).coalesce(2))


def build_membership_chain(members, first_key):
    """Return (member, key) rows that link consecutive members through a shared key."""
    edges = enumerate(zip(members, members[1:]), first_key)
    return [(member, key) for key, pair in edges for member in pair]


def compute_distances(memberships, start):
    members_by_key = defaultdict(set)
    keys_by_member = defaultdict(set)
    for member, key in memberships:
        if key is not None:
            members_by_key[key].add(member)
            keys_by_member[member].add(key)
    distances, queue = {start: 0}, [start]
    for member in queue:
        for neighbour in {
            m for key in keys_by_member[member] for m in members_by_key[key]
        } - distances.keys():
            distances[neighbour] = distances[member] + 1
            queue.append(neighbour)
    return distances


def test_connected_components_handle_long_chains_and_hot_keys(spark, tiny_hot_keys):
    memberships = [
        *build_membership_chain(
            random.Random(1).sample(range(-60, 60), 120), first_key=100
        ),
        *((member, 1) for member in range(200, 300)),
        *((299, key) for key in range(2, 40)),
        *[(400, 39), (400, 39), (500, None), (501, None), (501, 50)],
    ]
    expected = []
    for member in {member for member, _ in memberships}:
        component = compute_distances(memberships, member)
        keys = {key for other, key in memberships if other in component} - {None}
        expected.append((member, min(component), len(component), len(keys)))
    memberships_df = frame(spark, memberships, "who bigint, what bigint")
    components_df = graph.find_connected_groups(memberships_df, "who", "what")
    assert_same_rows(collect_rows(components_df), expected)


def test_nearest_source_breaks_ties_by_smallest_id(spark, tiny_hot_keys):
    sources = [9, 5, 700]
    memberships = [
        *build_membership_chain([9, 1, 2, 3, 5], first_key=10),
        *build_membership_chain([2, *range(100, 150)], first_key=1000),
        *build_membership_chain([9, *range(500, 520), 120], first_key=2000),
        *((member, 1) for member in (1, *range(20, 40))),
        *build_membership_chain([800, 801], first_key=2),
    ]
    nearest = {}
    for source in sources:
        for member, hops in compute_distances(memberships, source).items():
            nearest[member] = min(nearest.get(member, (hops, source)), (hops, source))
    result_df = graph.find_nearest_source(
        frame(spark, memberships, "who bigint, what bigint"),
        "who",
        "what",
        frame(spark, [(source,) for source in sources], "who bigint"),
    )
    assert_same_rows(
        collect_rows(result_df), [(member, *best) for member, best in nearest.items()]
    )


def test_tiled_groups_generate_each_pair_once(spark, monkeypatch):
    monkeypatch.setattr(pairs, "TILE_MEMBERS", 4)
    sizes = {1: 1, 2: 2, 3: 4, 4: 5, 5: 30}
    rows = [
        (team, member, size) for team, size in sizes.items() for member in range(size)
    ]
    pairs_df = pairs.generate_member_pairs(
        frame(spark, rows, "team int, who int, n int"), "team", "who", "n"
    )
    expected = [
        (team, n, *pair)
        for team, n in sizes.items()
        for pair in combinations(range(n), 2)
    ]
    assert_same_rows(collect_rows(pairs_df), expected)


def is_one_edit_apart(left, right):
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def test_finds_all_pairs_at_edit_distance_one(spark):
    base = "".join(random.Random(2).choices("abc", k=2000))
    texts = {
        "".join(letters)
        for size in range(1, 8)
        for letters in product("ab", repeat=size)
    }
    texts |= {
        base,
        base[1:],
        base + "x",
        base[:990] + "x" + base[991:],
        base[:90] + base[91:],
    }
    texts |= {"a\N{GRINNING FACE}", "\N{GRINNING FACE}\N{GRINNING FACE}"}
    rows = [*((1, text) for text in texts), (2, "abc")]
    pairs_df = pairs.find_one_edit_pairs(
        frame(spark, rows, "kind int, text string"), "text", within="kind"
    )
    expected = [
        (1, *pair)
        for pair in combinations(sorted(texts), 2)
        if is_one_edit_apart(*pair)
    ]
    assert_same_rows(
        collect_rows(pairs_df.select("a.kind", "a.text", "b.text")), expected
    )


def test_one_edit_pairs_avoid_shuffling_by_segment(spark):
    texts = ["abcdefghijklmnop", "abXdefghijklmnop", "YbcdeZghijklmnop", "qrstuvwxyz"]
    df = frame(spark, [(1, text) for text in texts], "kind int, text string")
    pairs_df = pairs.find_one_edit_pairs(df, "text", within="kind")
    assert not any("_stretch" in keys for keys in get_shuffle_keys(pairs_df))
    assert collect_rows(pairs_df.select("b.text", "a.text")) == [tuple(texts[:2])]
