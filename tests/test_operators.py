"""Tests comparing the operators with brute-force implementations on random data with one hot key."""

from __future__ import annotations

import random
import statistics
from collections import Counter, defaultdict
from itertools import combinations, pairwise, permutations

import pytest
from pyspark.sql import functions as F

from channelmill.operators.centrality import rank_members
from channelmill.operators.chains import walk_chains
from channelmill.operators.components import connected_components
from channelmill.operators.cooccurrence import count_cooccurrences
from channelmill.operators.frames import build_workflow_batch_filters
from channelmill.operators.matching import first_finish_within
from channelmill.operators.medians import aggregate_with_median
from channelmill.operators.ranking import latest_per_key, top_overall, top_per_group
from channelmill.operators.sequences import build_ordered_groups
from channelmill.operators.skew import lookup
from tests.builders import at, make_df, naive_at
from tests.comparison import to_records, to_sorted_tuples

KEYS = ["hot"] * 5 + ["a", "b", "A", "", "é"]


@pytest.fixture
def dice() -> random.Random:
    return random.Random(7)


def test_latest_per_key_keeps_latest_row_and_treats_null_as_oldest(spark):
    rows = [
        ("a", 1, 9),
        ("a", 2, 1),
        ("a", 2, 2),
        ("a", None, 10),
        ("b", None, 1),
        ("b", None, 2),
        (None, 1, 1),
    ]
    for input_rows in (rows, rows[::-1]):
        latest_df = latest_per_key(
            make_df(spark, "k string, time int, line int", input_rows),
            ["k"],
            ["time", "line"],
        )
        assert to_sorted_tuples(latest_df) == [
            (None, 1, 1),
            ("a", 2, 2),
            ("b", None, 2),
        ]


def test_top_n_assigns_ranks_without_gaps_or_ties(spark):
    input_df = make_df(
        spark,
        "k string, n int, id string",
        [("a", 5, "y"), ("a", 5, "x"), ("a", 9, "z"), ("b", 7, "w")],
    )
    order_by = [F.desc("n"), "id"]
    assert to_sorted_tuples(
        top_per_group(input_df, ["k"], order_by, 2, "place"), "id", "place"
    ) == [("w", 1), ("x", 2), ("z", 1)]
    assert to_sorted_tuples(
        top_overall(input_df, order_by, 3, "place"), "place", "id"
    ) == [(1, "z"), (2, "w"), (3, "x")]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(spark, how):
    input_df = make_df(
        spark, "k string, n int", [("a", 1), ("a", 1), ("A", 2), (None, 3)]
    )
    lookup_df = make_df(
        spark, "k string, name string", [("a", "found"), (None, "never")]
    )
    assert to_sorted_tuples(lookup(input_df, lookup_df, "k", how)) == to_sorted_tuples(
        input_df.join(lookup_df, "k", how)
    )


@pytest.mark.parametrize(
    ("workflows", "sizes"), [(9, [3, 3, 3]), (2, [1, 1]), (0, [0])]
)
def test_batch_filters_distribute_whole_workflows_evenly(spark, workflows, sizes):
    input_df = make_df(
        spark,
        "workflow string",
        [(f"w{n}",) for n in range(workflows) for _ in range(n + 1)],
    )
    assert [
        input_df.filter(condition).distinct().count()
        for condition in build_workflow_batch_filters(input_df, 3)
    ] == sizes


def test_ordered_groups_compute_previous_non_null_value_and_running_total(
    spark, either_path, dice
):
    rows = [
        (dice.choice(KEYS), n, dice.choice([None] * 8 + [n]), dice.randrange(5))
        for n in range(200)
    ]
    expected = []
    last_non_null = {}
    running_totals = Counter()
    for key, position, value, amount in rows:
        running_totals[key] += amount
        expected.append((position, last_non_null.get(key), running_totals[key]))
        if value is not None:
            last_non_null[key] = value
    input_df = make_df(
        spark,
        "k string, place int, value int, amount int",
        dice.sample(rows, len(rows)),
    )
    groups = build_ordered_groups(input_df, ["k"], ["place"]).with_previous(
        before=F.col("value")
    )
    assert (
        to_sorted_tuples(
            groups.with_running_total(so_far=F.col("amount")).rows,
            "place",
            "before",
            "so_far",
        )
        == expected
    )


def test_medians_are_exact(spark, either_path, dice):
    rows = [
        (dice.choice(KEYS), dice.choice([None, 5, dice.randrange(-50, 50)]))
        for _ in range(150)
    ]
    rows += [("nulls", None), ("one", 3), ("two", 1), ("two", 4)]
    values_by_key = {
        key: [value for row_key, value in rows if row_key == key and value is not None]
        for key, _ in rows
    }
    result_df = aggregate_with_median(
        make_df(spark, "k string, n bigint", rows),
        ["k"],
        "n",
        "mid",
        F.count("n").alias("of"),
    )
    expected = [
        (key, len(values), statistics.median(values) if values else None)
        for key, values in values_by_key.items()
    ]
    assert to_sorted_tuples(result_df, "k", "of", "mid") == sorted(expected)


def test_walk_chains_stops_at_missing_nodes_and_cycles(spark, either_path, dice):
    chains = {
        "long": dict(pairwise([0, *dice.sample(range(1, 20), 19), None])),
        "loop": {0: 1, 1: 2, 2: 3, 3: 4, 4: 2},
        "self": {0: 0},
        "dangling": {0: 1, 1: 2, 2: 9, 5: 1, 6: None},
        "headless": {1: 2, 2: None},
    }
    expected = []
    for name, successors in chains.items():
        path = [0] if 0 in successors else []
        while path and successors.get(path[-1]) not in (None, *path):
            path.append(successors[path[-1]])
        expected += [(name, node, step) for step, node in enumerate(path, 1)]
    nodes = [
        (name, node, next_node, node == 0)
        for name, successors in chains.items()
        for node, next_node in successors.items()
    ]
    result_df = walk_chains(
        make_df(spark, "chain string, node int, next int, is_first boolean", nodes)
    )
    assert to_sorted_tuples(result_df, "chain", "node", "step") == sorted(expected)


def test_connected_components_handles_path_star_and_cycle_graphs(spark, dice):
    path = dice.sample(range(30), 30)
    star = list(range(100, 120))
    cycle = [200, 201, 202]
    edges = [
        *pairwise(path),
        *((node, star[-1]) for node in star[:-1]),
        *combinations(cycle, 2),
    ]
    result_df = connected_components(
        make_df(spark, "low int, high int", map(sorted, edges))
    )
    assert to_sorted_tuples(result_df) == sorted(
        (node, min(nodes)) for nodes in (path, star, cycle) for node in nodes
    )


def random_groups(rng: random.Random) -> list[list[int]]:
    """Generate many small groups and two large ones that contain all or most members."""
    return [
        rng.sample(range(70), size)
        for size in [70, 60, *(rng.randrange(1, 7) for _ in range(60))]
    ]


@pytest.mark.parametrize("at_least", [1, 4])
def test_cooccurrence_counts_are_exact(spark, either_path, dice, at_least):
    groups = [
        (members, 1 + group_id % 2)
        for group_id, members in enumerate(random_groups(dice))
    ]
    member_counts = Counter(
        member for members, weight in groups for member in members * weight
    )
    pair_counts = Counter(
        pair
        for members, weight in groups
        for pair in [*combinations(sorted(members), 2)] * weight
    )
    memberships = [
        (group_id, member, weight)
        for group_id, (members, weight) in enumerate(groups)
        for member in members
    ]
    result_df = count_cooccurrences(
        make_df(spark, "g int, m int, times int", memberships),
        "g",
        "m",
        at_least,
        copies="times",
    )
    assert to_sorted_tuples(result_df) == sorted(
        (a, b, n, member_counts[a], member_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= at_least
    )


def test_count_cooccurrences_avoids_self_join_on_group_with_all_members(spark):
    # A self-join on this group would produce 45 billion pairs.
    members_df = spark.range(300_000)
    memberships_df = members_df.selectExpr("-1L AS g", "id").union(
        members_df.selectExpr("id div 2 AS g", "id")
    )
    result_df = count_cooccurrences(memberships_df, "g", "id", at_least=2)
    assert to_sorted_tuples(
        result_df.groupBy((F.col("b") - F.col("a")).alias("apart"), "shared").count()
    ) == [(1, 2, 150_000)]


def test_rank_members_matches_pagerank_on_explicit_graph(spark, either_path, dice):
    groups = [*random_groups(dice)[1:], [99]]
    weights = defaultdict(Counter)
    for a, b in (pair for members in groups for pair in permutations(members, 2)):
        weights[a][b] += 1
    scores = dict.fromkeys(weights, 1 / len(weights))
    for _ in range(6):
        contributions = {
            b: sum(
                scores[a] * weight / weights[a].total()
                for a, weight in weights[b].items()
            )
            for b in weights
        }
        scores = {
            member: 0.15 / len(weights) + 0.85 * contribution
            for member, contribution in contributions.items()
        }

    memberships_df = make_df(
        spark,
        "g int, m int",
        [(n, member) for n, members in enumerate(groups) for member in members],
    )
    actual = {
        row.pop("m"): row
        for row in to_records(rank_members(memberships_df, "g", "m", 6, 0.85))
    }
    assert actual == {
        member: {
            "neighbours": len(edge_weights),
            "total_weight": edge_weights.total(),
            "score": pytest.approx(scores[member], rel=1e-9),
        }
        for member, edge_weights in weights.items()
    }


def test_rank_members_avoids_materializing_edges_for_group_with_all_members(spark):
    members_df = spark.range(200_000)
    memberships_df = members_df.selectExpr("-1L AS g", "id").union(
        members_df.selectExpr("id div 2 AS g", "id")
    )
    ranked_df = rank_members(memberships_df, "g", "id", 2, 0.85).withColumn(
        "score", F.round(F.col("score") * 200_000, 6)
    )
    assert to_sorted_tuples(
        ranked_df.groupBy("neighbours", "total_weight", "score").count()
    ) == [(199_999, 200_000, 1.0, 200_000)]


def test_matches_each_start_to_first_finish_within_time_limit(spark, either_path, dice):
    starts, finishes = (
        [(dice.choice(KEYS), 10 * dice.randrange(60)) for _ in range(70)]
        for _ in range(2)
    )
    expected = []
    for start_id, (key, offset) in enumerate(starts):
        candidates = [
            naive_at(seconds=end)
            for finish_key, end in finishes
            if finish_key == key and offset <= end <= offset + 30
        ]
        expected.append((start_id, min(candidates, default=None)))
    rows = [
        (start_id, key, at(seconds=offset), None)
        for start_id, (key, offset) in enumerate(starts)
    ]
    rows += [(None, key, None, at(seconds=offset)) for key, offset in set(finishes)]
    events_df = make_df(spark, "n int, k string, t0 timestamp, t1 timestamp", rows)
    assert (
        to_sorted_tuples(first_finish_within(events_df, "k", "t0", "t1", 30), "n", "t1")
        == expected
    )
