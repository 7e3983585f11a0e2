"""Connected components using the large-star/small-star algorithm of Kiveris et al. (2014)."""

from itertools import cycle

from pyspark.sql import DataFrame

from boxreel.functions.frames import aggregate, project
from boxreel.operators.joins import join_skewed
from boxreel.runtime import IterationCheckpointer, materialize


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if it is smaller."""
    min_neighbours = aggregate(links, ["high"], least="min(low)").withColumnRenamed(
        "high", "low"
    )
    joined = join_skewed(links, min_neighbours, ["low"], "left")
    return project(
        joined, "high", low="coalesce(least, low)", moved="least IS NOT NULL"
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    joined = join_skewed(links, aggregate(links, ["high"], least="min(low)"), ["high"])
    return project(
        joined, high="IF(low = least, high, low)", low="least", moved="low != least"
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (a, b), return (node, root) for each non-root node, where root is its component's minimum node.

    A chain converges in a number of iterations logarithmic in its length. No iteration collects a node's
    neighbours and each is checkpointed, so neither high-degree nodes nor executor loss stall the job.
    """
    links = materialize(
        project(
            edges.where("a != b"), high="greatest(a, b)", low="least(a, b)"
        ).distinct()
    )
    steps = cycle([_small_star, _large_star])
    checkpointer = IterationCheckpointer()
    unchanged_steps = 0
    while unchanged_steps < 2:
        updated_links = aggregate(
            next(steps)(links), ["high", "low"], moved="bool_or(moved)"
        )
        updated_links, metrics = checkpointer.store(
            updated_links, moves="count_if(moved)"
        )
        links = updated_links.drop("moved")
        unchanged_steps = 0 if metrics["moves"] else unchanged_steps + 1
    return project(links, node="high", root="low")
