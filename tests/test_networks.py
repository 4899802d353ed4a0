"""Tests comparing connected components and shortest distances with a reference breadth-first search."""

from __future__ import annotations

from collections import Counter, defaultdict

from scorebook.networks import queries
from scorebook.operators.graph import connected_components, shortest_distances
from tests.support import plain_loader
from tests.support.compare import assert_rows_equal, read_table_rows


class Network:
    def __init__(self, memberships):
        members_by_group = defaultdict(set)
        for member, group_key in memberships:
            members_by_group[group_key].add(member)
        self.neighbours = defaultdict(set)
        for member, group_key in memberships:
            self.neighbours[member] |= (
                set() if group_key is None else members_by_group[group_key]
            )

    def distances(self, source) -> dict:
        distances, queue = {source: 0}, [source]
        for member in queue:
            for neighbour in self.neighbours[member].difference(distances):
                distances[neighbour] = distances[member] + 1
                queue.append(neighbour)
        return distances

    def groups(self) -> dict:
        components = {}
        for member in self.neighbours:
            if member not in components:
                component = set(self.distances(member))
                components |= dict.fromkeys(component, component)
        return components


def build_teammate_network(rosters) -> Network:
    return Network(
        [
            (
                row["player_id"],
                None if row["team"] is None else (row["match_id"], row["team"]),
            )
            for row in rosters
        ]
    )


def test_teammate_groups(spark, data_dir):
    groups = build_teammate_network(
        read_table_rows(data_dir, "stored_match_players")
    ).groups()
    assert_rows_equal(
        queries.teammate_groups(spark, data_dir),
        [(player, min(group), len(group)) for player, group in groups.items()],
    )


def test_teammate_distances(spark, data_dir):
    rosters = read_table_rows(data_dir, "stored_match_players")
    match_counts = Counter(
        player for player, _ in {(row["player_id"], row["match_id"]) for row in rosters}
    )
    source = min(match_counts, key=lambda player: (-match_counts[player], player))
    distances = build_teammate_network(rosters).distances(source)
    assert_rows_equal(
        queries.teammate_distances(spark, data_dir),
        [(player, source, distances.get(player)) for player in match_counts],
    )


def test_identity_clusters(spark, data_dir):
    id_name_pairs = {
        (row["player_id"], row["player_name"])
        for row in read_table_rows(data_dir, "stored_players")
    }
    for document in plain_loader.loadable(
        plain_loader.get_latest_documents(read_table_rows(data_dir, "match_files"))
    ).values():
        id_name_pairs |= {
            (player_id, name) for player_id, _, name, _ in document.roster()
        }
    clusters = Network(id_name_pairs).groups()
    expected = [
        (
            player,
            name,
            min(clusters[player]),
            len(clusters[player]),
            len(
                {
                    other_name
                    for other_id, other_name in id_name_pairs
                    if other_id in clusters[player]
                }
            ),
        )
        for player, name in id_name_pairs
    ]
    assert_rows_equal(queries.player_identity_clusters(spark, data_dir), expected)


def make_chain_graph(spark, length: int):
    return spark.range(length).selectExpr(
        "string(id) AS member", "explode(array(id, id + 1)) AS circle"
    )


def test_removing_edge_splits_long_chain_into_two_components(spark):
    components_df = connected_components(
        make_chain_graph(spark, 2000).where("circle <> 700")
    )
    assert_rows_equal(
        components_df.groupBy("component").count().select("count"), [(700,), (1300,)]
    )


def test_shortest_distances_traverses_entire_chain(spark):
    distances_df = shortest_distances(
        make_chain_graph(spark, 14), spark.sql("SELECT '1' AS member")
    )
    assert_rows_equal(distances_df, [(str(i), abs(i - 1)) for i in range(14)])
