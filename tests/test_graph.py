import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import col

from accrete.operators.components import connected_components
from accrete.operators.contacts import contact_summary
from accrete.operators.graph import co_occurrence_pairs
from accrete.plans import league_graph
from accrete.plans.league_graph_sql import (
    GRAPH_PLAYER_PAIR_EDGES,
    PLAYER_NETWORK_DEGREES,
)
from accrete.sources.literals import literal_rows
from tests.support import assert_same_rows, to_sorted_rows, run_sql, write_inputs


def reference_connected_components(vertices, edges):
    neighbours = defaultdict(set)
    for source, target in edges:
        neighbours[source].add(target)
        neighbours[target].add(source)
    rows, unvisited = [], set(vertices)
    while unvisited:
        component, frontier = set(), {min(unvisited)}
        while frontier:
            component |= frontier
            frontier = (
                set().union(*(neighbours[vertex] for vertex in frontier)) - component
            )
        unvisited -= component
        rows += [(vertex, min(component), len(component)) for vertex in component]
    return rows


@pytest.mark.parametrize("block_size", [1, 7, 256])
def test_co_occurrence_emits_each_pair_once_for_any_block_size(spark, block_size):
    rosters = {1: range(-20, 30), 2: range(3), 3: range(1), 4: range(8)}
    members = [
        (event, member, event) for event, roster in rosters.items() for member in roster
    ]
    members_df = literal_rows(spark, members, "event int, member int, tag int")
    pairs_df = co_occurrence_pairs(members_df, "event", "member", block_size)
    assert_same_rows(
        pairs_df.select("subject.tag", "object.member", "subject.member"),
        [
            (event, *pair)
            for event, roster in rosters.items()
            for pair in combinations(roster, 2)
        ],
    )


def test_edges_and_degrees_match_reference_sql_with_skewed_games(spark, tmp_path):
    rng = random.Random(8)
    game_details = [
        {
            "game_id": game_id,
            "team_id": 1,
            "player_id": player_id,
            "team_abbreviation": rng.choice(
                [None, "A", "A", "B", "B", f"alone {player_id}"]
            ),
        }
        for game_id, num_players in enumerate([150, 70, *[5] * 40])
        for player_id in rng.sample(range(200), num_players)
    ]
    data_dir = write_inputs(tmp_path, game_details=game_details)
    for job, sql in [
        (league_graph.graph_player_pair_edges, GRAPH_PLAYER_PAIR_EDGES),
        (league_graph.player_network_degrees, PLAYER_NETWORK_DEGREES),
    ]:
        assert_same_rows(job(spark, data_dir), run_sql(sql, data_dir))


def test_contact_summary_handles_events_too_large_to_self_join(spark):
    """Each member is in three large events (side set by an ID bit) and one two-member event."""
    members_df = spark.range(50_000).selectExpr(
        "id",
        "stack(4, -1L, id % 2, -2L, id DIV 2 % 2, -3L, id DIV 4 % 2, id DIV 2, 0L)",
    )
    summary_df = contact_summary(
        members_df.toDF("id", "event", "side"), "event", "id", "side"
    )
    assert to_sorted_rows(summary_df.where(col("id").isin(0, 7, 49_999))) == [
        (0, 4, 43_749, 43_750, 1, 3),
        (7, 4, 43_749, 43_750, 6, 3),
        (49_999, 4, 43_749, 43_750, 7, 3),
    ]


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = random.Random(4)
    edges = [(n, n + 1) for n in range(-100, 100)] + [(300, n) for n in range(200, 301)]
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(90)]
    vertices = range(-100, 620)
    components_df = connected_components(
        literal_rows(spark, zip(vertices), "id bigint"),
        literal_rows(spark, edges + edges[:9], "source bigint, target bigint"),
        "id",
    )
    assert_same_rows(components_df, reference_connected_components(vertices, edges))


def test_teammate_components_match_bfs_over_all_teammate_pairs(spark, data_dir):
    pairs_sql = f"""SELECT subject_identifier::BIGINT, object_identifier::BIGINT
        FROM ({GRAPH_PLAYER_PAIR_EDGES}) WHERE edge_type = 'shares_team'"""
    players = run_sql("SELECT player_id FROM game_details", data_dir)[
        "player_id"
    ].to_pylist()
    expected = reference_connected_components(
        players, to_sorted_rows(run_sql(pairs_sql, data_dir))
    )
    assert_same_rows(league_graph.teammate_components(spark, data_dir), expected)


def test_per_type_loads_match_full_graph_build(spark, awkward_dir, tmp_path):
    full_dir = str(tmp_path / "whole")
    per_type_dir = str(tmp_path / "pieces")
    league_graph.graph_plays_on_edges(spark, awkward_dir, full_dir)
    league_graph.property_graph_build(spark, awkward_dir, full_dir)
    for load in (
        league_graph.graph_game_vertices,
        league_graph.graph_team_vertices,
        league_graph.graph_player_vertices,
        league_graph.graph_plays_in_edges,
        league_graph.graph_player_pair_edges,
        league_graph.graph_plays_on_edges,
    ):
        load(spark, awkward_dir, per_type_dir)
    for spec in (league_graph.VERTICES, league_graph.EDGES):
        assert_same_rows(
            spec.open(spark, per_type_dir).read(), spec.open(spark, full_dir).read()
        )
