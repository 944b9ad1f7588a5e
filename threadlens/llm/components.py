"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.llm.workspace import Workspace


def connected_components(links: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Columns node and component (the smallest node reachable) for all nodes of ``links``.

    ``links`` has the long columns x and y; direction, repeats and loops do not matter. ``known``
    is an earlier result of this function: its links count too, and are not followed again.

    In each step every label joins the neighbour that a fresh random order puts first, and then
    the one which that neighbour joined. This leaves a fraction of the labels, until no links are
    left. Each step is a written table, so none is computed twice.
    """
    stored = Workspace(links.sparkSession, "components").store
    if known is not None:
        links = _relabelled(links, known)
    links = stored(links.select("x", "y").where("x != y").distinct(), "links-0")
    steps: list[DataFrame] = []
    while not links.isEmpty():
        step = len(steps) + 1
        order = lambda name: F.struct(F.xxhash64(F.lit(step), F.col(name)), F.col(name).alias("node"))
        ends = links.select(F.inline(F.array(F.struct("x", "y"), F.struct(F.col("y").alias("x"), F.col("x").alias("y")))))
        first = stored(ends.groupBy("x").agg(F.min(order("y")).alias("to")).select(
            F.col("x").alias("node"), F.least(order("x"), "to")["node"].alias("component")), f"first-{step}")
        steps.append(stored(_followed(first, first), f"joined-{step}"))
        links = stored(_relabelled(links, steps[-1]).where("x != y"), f"links-{step}")

    if not steps:
        return known if known is not None else links.select(F.col("x").alias("node"), F.col("y").alias("component"))
    # From the last step, which has the fewest labels, back to the first.
    labels = steps.pop()
    while steps:
        labels = _followed(steps.pop(), labels)
    labels = stored(labels, "labels")
    smallest = labels.groupBy("component").agg(F.min("node").alias("smallest"))
    found = labels.join(smallest, "component").select("node", F.col("smallest").alias("component"))
    if known is not None:
        new = found.join(known.select("node"), "node", "left_anti")
        found = _followed(known, found).unionByName(new)
    return stored(found, "components")


def _followed(labels: DataFrame, further: DataFrame) -> DataFrame:
    """``labels`` (node, component) with each component replaced by its own in ``further``, if any."""
    further = further.select(F.col("node").alias("component"), F.col("component").alias("further"))
    return labels.join(further, "component", "left").select(
        "node", F.coalesce("further", "component").alias("component"))


def _relabelled(links: DataFrame, labels: DataFrame) -> DataFrame:
    """``links`` between the components of their nodes; a node without one stands for itself."""
    of = lambda side: labels.select(F.col("node").alias(side), F.col("component").alias(f"of_{side}"))
    return links.join(of("x"), "x", "left").join(of("y"), "y", "left").select(
        F.coalesce("of_x", "x").alias("x"), F.coalesce("of_y", "y").alias("y"))
