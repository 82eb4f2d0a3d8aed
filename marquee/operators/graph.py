"""Iterative graph algorithms over the collaboration graph, as DataFrame loops.

People are linked when they share a crew row. Components and distances are found
on the person-title incidence table, which is linear in the credits: a title with
n people costs n rows, never n * n. Only PageRank needs the person-person edges
themselves, because a person's degree counts distinct neighbours; those pairs are
formed inside one crew row at a time, so their number is bounded by the square of
that row's list length.

Every loop keeps its state in a table written to the shared
checkpoint folder, so lineage stays short and a lost executor costs one step. The
only values brought to the driver are one or two numbers per step that decide
whether to go on.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.linked import OWN, Linked, Part, linked_groups, node_rows, pack
from marquee.scratch import Scratch

#: Rows with the same key that one task may gather for a join.
BUSY = 100_000


def incidence(credits: DataFrame, node: str = "nconst", group: str = "tconst") -> DataFrame:
    """Distinct (node, group) pairs with null nodes removed."""
    return credits.select(node, group).where(F.col(node).isNotNull()).distinct()


def _join_by_size(rows: DataFrame, groups: DataFrame, key: str, size: str, busy: int) -> DataFrame:
    """Join rows with the one row of their group; groups of more than ``busy`` rows stay spread over all tasks.

    There is at most one such group for every ``busy`` rows, so these few are sent to the rows instead.
    """
    large = F.broadcast(groups.where(F.col(size) > busy))
    return (rows.join(large, key)
            .unionByName(rows.join(large.select(key), key, "left_anti").join(groups.where(F.col(size) <= busy), key)))


def component_labels(edges: DataFrame, *, busy: int = BUSY) -> DataFrame:
    """Label every node of the edges ``a, b`` with the smallest node of its component.

    Alternates two contractions until every component is a star: every node links its larger
    neighbours to its smallest one, then its smaller neighbours and itself to its
    smallest one. Each pass keeps components whole and roughly halves the distances
    within them, so a chain of n nodes takes about log(n) passes. Edges that touch a
    null are ignored. In the end all nodes of a component hang on its smallest one, so the edges
    of nodes with more than ``busy`` of them are never gathered. Each contraction is written before
    the next one reads it: plans stay short, however often a step uses the one before it, and so does
    what the driver holds for them. Returns ``node, component`` without nodes that have no edge to
    another node.
    """
    scratch = Scratch(edges.sparkSession, "components")
    pairs = scratch.write(edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    ends = F.array(F.struct(F.col("u").alias("node"), F.col("v").alias("m"), F.lit(1).alias("below"), F.lit(0).alias("above")),
                   F.struct(F.col("v").alias("node"), F.col("v").alias("m"), F.lit(0).alias("below"), F.lit(1).alias("above")))
    while True:
        # Each node's smallest neighbour, or itself, and how many smaller and larger neighbours it has.
        nodes = scratch.write(pairs.select(F.inline(ends)).groupBy("node")
                              .agg(F.min("m").alias("m"), F.sum("below").alias("below"), F.sum("above").alias("above")))
        if not nodes.where("below > 1 or below = 1 and above > 0").limit(1).count():
            scratch.drop(pairs)
            return nodes.select("node", F.col("m").alias("component"))
        nearest = nodes.where("above > 0").select(F.col("node").alias("v"), "m", "above")
        large = scratch.write(_join_by_size(pairs, nearest, "v", "above", busy).select("u", F.col("m").alias("v")).distinct())
        scratch.drop(nodes)
        scratch.drop(pairs)
        nearest = large.groupBy("u").agg(F.min("v").alias("m"))
        pairs = scratch.write(large.join(nearest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                              .unionByName(nearest.withColumnRenamed("m", "v")).distinct())
        scratch.drop(large)


def connected_components(inc: DataFrame, node: str = "nconst", group: str = "tconst", *, busy: int = BUSY) -> DataFrame:
    """Label every node with the smallest node id reachable from it through shared groups.

    Every group links its nodes to its smallest one, which costs one edge per node and
    leaves components as they are. Returns ``node, component, component_size``.
    """
    smallest = inc.groupBy(group).agg(F.min(node).alias("a"))
    labels = component_labels(inc.join(smallest, group).select("a", F.col(node).alias("b")), busy=busy)
    nodes = inc.select(node).distinct()
    labelled = Scratch(inc.sparkSession, "labelled").write(
        nodes.join(labels.withColumnRenamed("node", node), node, "left").withColumn("component", F.coalesce("component", node)))
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return _join_by_size(labelled, sizes, "component", "component_size", busy).select(node, "component", "component_size")


def hop_distances(inc: DataFrame, source: str, node: str = "nconst", group: str = "tconst") -> DataFrame:
    """Fewest links from source to every reachable node (breadth-first, one hop a step).

    One hop goes from a node through a group it belongs to, to the group's other
    nodes. A group is only met again from the nodes that were found through it, and
    those only from their own groups, so a step compares with the step before it and
    writes nothing but the nodes it has found. Returns ``node, hops``; empty when source
    is not a node.
    """
    scratch = Scratch(inc.sparkSession, "hops")
    inc = scratch.write(inc)
    frontier = scratch.write(inc.where(F.col(node) == F.lit(source)).select(node).distinct())
    hops = frontier.select(node, F.lit(0).alias("hops"))
    crossed = scratch.write(inc.where("false").select(group))
    step = 0
    while frontier.limit(1).count():
        step += 1
        groups = scratch.write(inc.join(frontier, node, "left_semi").select(group).distinct().join(crossed, group, "left_anti"))
        scratch.drop(crossed)
        crossed = groups
        reached = inc.join(groups, group, "left_semi").select(node).distinct()
        frontier = scratch.write(reached.join(frontier, node, "left_anti"))
        hops = hops.unionByName(frontier.select(node, F.lit(step).alias("hops")))
    return hops


def numbered_groups(groups: DataFrame, members: str = "members") -> tuple[DataFrame, DataFrame]:
    """Number the nodes of groups so that nodes with more links have larger numbers.

    ``groups`` holds one list of different nodes a row. Returns the nodes as ``node, number`` and the
    lists as ``numbers``, sorted, without those of one node. Numbers take less room than ids wherever
    links are shuffled. A node counts the other members of all its groups, repeated ones too.
    """
    scratch = Scratch(groups.sparkSession, "numbered")
    listed = groups.select(F.monotonically_increasing_id().alias("row"), F.col(members).alias("members"))
    met = (listed.select(F.explode("members").alias("node"), (F.size("members") - 1).alias("others"))
           .groupBy("node").agg(F.sum("others").alias("met")))
    nodes = scratch.write(met.orderBy("met", "node").select("node", F.monotonically_increasing_id().alias("number")))
    lists = (listed.where(F.size("members") > 1).select("row", F.explode("members").alias("node")).join(nodes, "node")
             .groupBy("row").agg(F.array_sort(F.collect_list("number")).alias("numbers")).select("numbers"))
    return nodes, lists


def numbered_links(lists: DataFrame) -> DataFrame:
    """Every two nodes that share a list of ``numbered_groups``, once, as ``low, high``."""
    return (lists.select("numbers", F.posexplode("numbers").alias("at", "low"))
            .select("low", F.explode(F.expr("slice(numbers, at + 2, size(numbers))")).alias("high")).distinct())


def triangle_counts(links: DataFrame) -> DataFrame:
    """Each node's number of neighbours and of triangles: ``number, degree, triangles``.

    ``links`` holds each undirected link once as ``low, high``, from ``numbered_links``. A node keeps a
    list of its neighbours with larger numbers. As these have more links, the list has at most about the
    square root of twice the links, each counted once for every group that has it, whatever the node's degree. Every link takes the rest of the lower
    end's list to the higher end, and what both lists share closes a triangle.
    """
    scratch = Scratch(links.sparkSession, "triangles")
    above = scratch.write(links.groupBy("low").agg(F.array_sort(F.collect_list("high")).alias("above")))
    sent = (above.select("low", "above", F.posexplode("above").alias("at", "high"))
            .select("low", "high", F.expr("slice(above, at + 2, size(above))").alias("rest")))
    met = sent.where(F.size("rest") > 0).join(above.select(F.col("low").alias("high"), "above"), "high")
    closed = met.select("low", "high", F.array_intersect("rest", "above").alias("third")).where(F.size("third") > 0)

    def counted(number: str, degree: Column, triangles: Column) -> Column:
        return F.struct(F.col(number).alias("number"), degree.cast("long").alias("degree"), triangles.cast("long").alias("triangles"))

    none, one = F.lit(0), F.lit(1)
    corners = closed.select(F.inline(F.concat(
        F.array(counted("low", none, F.size("third")), counted("high", none, F.size("third"))),
        F.transform("third", lambda x: F.struct(x.alias("number"), none.cast("long").alias("degree"), one.cast("long").alias("triangles"))))))
    ends = (above.select(F.inline(F.array(counted("low", F.size("above"), none))))
            .unionByName(above.select(F.explode("above").alias("number")).select(F.inline(F.array(counted("number", one, none))))))
    return ends.unionByName(corners).groupBy("number").agg(F.sum("degree").alias("degree"), F.sum("triangles").alias("triangles"))


def page_rank(groups: DataFrame, damping: float = 0.85, tol: float = 1e-13, links_per_job: int = 10_000_000) -> DataFrame:
    """PageRank with uniform teleport and dangling mass spread evenly over all nodes.

    Nodes are linked once, in both directions, when they share a row of ``groups`` (``key, members``).
    Returns ``node, rank`` with ranks summing to 1; the errors of all ranks sum to at most tol.

    With P the walk over linked nodes, the rank vector is x / sum(x) for x = 1 + d * P x.
    Links go both ways, so the eigenvalues of P are real and lie within 1 of zero. Chebyshev
    iteration then takes about a third of the steps of repeated walks, needs no global value
    inside a step, and bounds its error in advance, which fixes the number of steps.

    Links stay in their parts, and a step shuffles one number per node and linked part. A job takes
    as many steps as use ``links_per_job`` links, at least one, and its shuffles are deleted after it.
    """
    nodes, sizes, links = linked_groups(groups)
    scratch = Scratch(nodes.sparkSession, "rank")
    d = float(damping)

    def start(part: Part, own: list, got: dict):
        x = np.where(part.degree > 0, 1.0 / (1.0 - d), 1.0)
        yield part.number, OWN, pack(x, x), int(part.degree.sum())

    def walk(weight: float | None, goes_on: bool):
        def work(part: Part, own: list, got: dict):
            x, before = own
            if weight is not None:
                came = np.bincount(part.at, part.neighbours(got)[0], part.size)
                x, before = weight * (1.0 + d * came - before) + before, x
            yield part.number, OWN, pack(x, before), 0
            if goes_on:
                yield from part.sends(x / np.maximum(part.degree, 1))
        return work

    with Linked(sizes, links) as linked:
        kept = scratch.write(linked.step(None, start))
        n_links = kept.agg(F.sum("changed")).first()[0] or 0
        # The error shrinks by this factor a step; at first it is at most 4 * sqrt(links) of the total.
        shrink = d / (1.0 + math.sqrt(1.0 - d * d))
        weights = [1.0]
        for step in range(2, math.ceil(math.log(4.0 * math.sqrt(n_links + 1) / tol) / -math.log(shrink)) + 1):
            weights.append(1.0 / (1.0 - d * d * weights[-1] / (2.0 if step == 2 else 4.0)))
        together = min(max(links_per_job // (n_links + 1), 1), 10)
        for first in range(0, len(weights), together):
            job = weights[first:first + together]
            sent = linked.step(kept, walk(None, True))
            for i, weight in enumerate(job):
                sent = linked.step(sent, walk(weight, i + 1 < len(job)))
            after = scratch.write(sent)
            scratch.drop(kept)
            kept = after
    x = Scratch(groups.sparkSession, "rank").write(node_rows(kept, "double").join(nodes, "number").select("node", "value"))
    return x.select("node", (F.col("value") / F.lit(x.agg(F.sum("value")).first()[0])).alias("rank"))
