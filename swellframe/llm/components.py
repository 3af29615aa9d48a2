"""Distributed connected components for graphs too large for a single machine."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swellframe.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges ``(a, b)`` with its ``component``, a representative node ID.

    Each iteration merges every node into the minimum of itself and its neighbours. Iterations
    alternate between ID order, which contracts a star centred on its smallest node in one step,
    and pseudorandom order, which shrinks even a long chain by a constant factor. Each iteration is
    materialized, so losing an executor recomputes at most one iteration.
    """
    merges = []
    for iteration in count():
        merges.append(stored(_find_merge_targets(edges, iteration), "merges"))
        edges = stored(_contract_edges(edges, merges[-1]), "edges")
        if edges.isEmpty():
            break
    labels = merges.pop()
    for previous_labels in reversed(merges):
        labels = previous_labels.join(
            labels.toDF("component", "final"), "component", "left"
        ).select("node", F.coalesce("final", "component").alias("component"))
    return stored(labels, "components") if merges else labels


def _find_merge_targets(edges: DataFrame, iteration: int) -> DataFrame:
    def build_sort_key(node_col: str) -> Column:
        rank = (
            F.xxhash64(node_col, F.lit(iteration)) if iteration % 2 else F.col(node_col)
        )
        return F.struct(rank.alias("rank"), F.col(node_col).alias("id"))

    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(build_sort_key("a"), build_sort_key("b")).alias("offer"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["id"].alias("component"))


def _contract_edges(edges: DataFrame, targets: DataFrame) -> DataFrame:
    remapped_edges = edges.join(targets.toDF("a", "from"), "a").join(
        targets.toDF("b", "to"), "b"
    )
    return (
        remapped_edges.filter(F.col("from") != F.col("to"))
        .select(F.least("from", "to").alias("a"), F.greatest("from", "to").alias("b"))
        .distinct()
    )
