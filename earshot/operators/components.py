"""Connected components, for general graphs and for the bipartite user-track graph of plays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.operators.plays import get_played_pairs
from earshot.operators.ranking import add_row_numbers
from earshot.operators.skew import join_lookup_table
from earshot.session import materialize


def find_listening_components(plays: DataFrame) -> DataFrame:
    """Return ``(user_id, component, n_users, n_tracks)`` for every user with a played track.

    A component is labeled with its smallest user id. Each track is first contracted into one of its
    listeners, which leaves a user graph with no more edges than there are played pairs.
    Users are mapped to integer indices so that edges don't carry the raw ids.
    """
    pairs = materialize(
        get_played_pairs(plays, by_user=True).drop("plays"), drop_shuffles=True
    )
    user_index = add_row_numbers(
        pairs.select("user_id").distinct(), ["user_id"], "node"
    )
    edges = materialize(
        join_lookup_table(pairs, user_index, "user_id").drop("user_id"),
        drop_shuffles=True,
    )
    min_listeners = materialize(
        edges.groupBy("track_id").agg(F.min("node").alias("owner")), drop_shuffles=True
    )
    roots = connected_components(
        join_lookup_table(edges, min_listeners, "track_id").select("node", "owner")
    )

    track_counts = min_listeners.groupBy(F.col("owner").alias("node")).count()
    users_with_roots = user_index.join(track_counts, "node", "left").join(
        roots, "node", "left"
    )
    members = materialize(
        users_with_roots.select(
            "user_id", F.coalesce("root", "node").alias("root"), "count"
        )
    )
    component_sizes = members.groupBy("root").agg(
        F.min("user_id").alias("component"),
        F.count("*").alias("n_users"),
        F.sum("count").alias("n_tracks"),
    )
    return join_lookup_table(members.drop("count"), component_sizes, "root").drop(
        "root"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for a two-column edge list, where ``root`` is the smallest reachable node.

    Nodes that are their own root are omitted. Large-star and small-star steps alternate until every
    component is a star (Kiveris et al., *Connected Components in MapReduce and Beyond*, SoCC 2014).
    Neither adds edges or collects adjacency lists, and even a long chain takes logarithmically many steps.
    """
    oriented = edges.toDF("a", "b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    current_edges = materialize(oriented.filter("root < node").distinct())
    while not _is_star_forest(current_edges):
        current_edges = materialize(_small_star(_large_star(current_edges)))
    return current_edges


def _find_min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    joined = join_lookup_table(
        edges, _find_min_neighbors(edges).toDF("root", "lowest"), "root", "left"
    )
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbors to its smallest neighbor."""
    joined = join_lookup_table(edges, _find_min_neighbors(edges), "node")
    return joined.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbor has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_larger", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_larger").alias("is_larger"), F.count("*").alias("degree")
    )
    return degrees.filter("is_larger = 1 AND degree > 1").count() == 0
