"""The tree of all openings that conversations share, with totals for every subtree.

A node stands for one distinct sequence of first turns; the top stands for no turn at all.
Totals over subtrees are found by centroid decomposition, which takes few steps for a bushy
tree and for one very long conversation alike. Every node weighs as many conversations as
run through it, so the weight of its subtree is known from the start. In each component the
centroid is the lowest node that still has more than half of the weight below it, and the
nodes of which that is true are the path from the centroid to the component's top. What the
centroid's subtree adds up to goes to each node of that path. Then the centroid is taken out,
which leaves components of at most half the weight, and the next step splits these.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.mixing import word_count
from marquee.scratch import Scratch

#: Turns of one conversation are numbered in spans of this many turn numbers.
SPAN = 1024
#: Conversation ids within a range of this width are joined before they are hashed.
ID_RANGE = 65_536


def _openings(turns: DataFrame, scratch: Scratch) -> DataFrame:
    """Every turn with the node that its conversation has reached: ``id, depth, length, node, parent, words``.

    A node is named by the exclusive or of 128-bit hashes of its turns and their places, so
    long conversations are named span by span.
    """
    in_span = Window.partitionBy("id", "span").orderBy("turn", "a", "b")
    numbered = scratch.write(turns.withColumn("place", F.row_number().over(in_span)))
    earlier = Window.partitionBy("id").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = (numbered.groupBy("id", "span").agg(F.count(F.lit(1)).alias("turns"))
             .select("id", "span", F.coalesce(F.sum("turns").over(earlier), F.lit(0)).alias("before"),
                     F.sum("turns").over(Window.partitionBy("id")).alias("length")))
    hashed = (numbered.join(spans, ["id", "span"]).withColumn("depth", F.col("before") + F.col("place"))
              .select("id", "span", "depth", "length", "words", F.xxhash64("a", "depth").alias("a"), F.xxhash64("b", "depth").alias("b")))
    reached = (hashed.groupBy("id", "span").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
               .select("id", "span", *[F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in "ab"]))
    so_far = Window.partitionBy("id", "span").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    node = [F.bit_xor(c).over(so_far).bitwiseXOR(F.col(f"{c}_before")).alias(f"{c}_node") for c in "ab"]
    named = hashed.join(reached, ["id", "span"]).select("*", *node)
    return named.select("id", "depth", "length", F.struct(F.col("a_node").alias("a"), F.col("b_node").alias("b")).alias("node"),
                        F.struct(F.col("a_node").bitwiseXOR(F.col("a")).alias("a"), F.col("b_node").bitwiseXOR(F.col("b")).alias("b")).alias("parent"),
                        "words")


def _subtree_sums(paths: DataFrame, values: list[str], scratch: Scratch) -> DataFrame:
    """Sums of ``values`` over each node's subtree, by centroid decomposition: ``node`` and the sums.

    ``paths`` lists the nodes of enough conversations to meet every node: ``id, depth, node,
    parent``, the ``weight`` of the node's subtree, ``own`` (true in one row of each node), the
    values (zero where not ``own``), and the component ``part`` with its weight ``total``.
    """
    found, before = [], None
    heavy = 2 * F.col("weight") > F.col("total")
    while not paths.isEmpty():
        centroids = paths.where(heavy).groupBy("part").agg(F.min(F.struct("weight", "depth", "node")).alias("centroid"))
        cut = paths.join(centroids, "part")
        pieces = cut.where(F.col("parent") == F.col("centroid.node")).select(
            "part", "id", F.col("node").alias("piece"), F.col("weight").alias("piece_weight"))
        is_centroid = F.col("node") == F.col("centroid.node")
        lower = F.col("piece").isNotNull() & (F.col("depth") > F.col("centroid.depth"))
        split = scratch.write(cut.join(pieces, ["part", "id"], "left").withColumn("lower", lower).withColumn("out", is_centroid))
        if before is not None:
            scratch.drop(before)
        before = split
        below = split.where("own and (lower or out)").groupBy("part").agg(*[F.sum(v).alias(v) for v in values])
        found.append(scratch.write(split.where(heavy & F.col("own")).select("part", "node").join(below, "part").drop("part")))
        weight_left = F.col("weight") - F.when(heavy & ~F.col("lower"), F.col("centroid.weight")).otherwise(0)
        paths = split.where("not out").select(
            "id", "depth", "node", "parent", "own", *values, weight_left.alias("weight"),
            F.when(F.col("lower"), F.col("piece")).otherwise(F.col("part")).alias("part"),
            F.when(F.col("lower"), F.col("piece_weight")).otherwise(F.col("total") - F.col("centroid.weight")).alias("total"))
    sums = found[0]
    for more in found[1:]:
        sums = sums.unionByName(more)
    return sums.groupBy("node").agg(*[F.sum(v).alias(v) for v in values])


def _ends(openings: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at a node, ascending and joined by commas.

    Ids are sorted and joined range by range; only the hashing itself goes through them in turn.
    """
    joined = (openings.where("depth = length").groupBy("node", F.expr(f"id div {ID_RANGE}").alias("range"))
              .agg(F.array_join(F.sort_array(F.collect_list("id")).cast("array<string>"), ",").alias("ids")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*[c.to_pylist() for c in batch.columns]):
                if (a, b) == node:
                    state.update(b"," + ids.encode())
                else:
                    done += [(*node, state.hexdigest())] if node else []
                    node, state = (a, b), hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip(("a", "b", "ends"), d)) for d in done], schema=schema)
        if node:
            yield pa.RecordBatch.from_pylist([{"a": node[0], "b": node[1], "ends": state.hexdigest()}], schema=schema)

    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends", pa.string())])
    in_order = joined.repartition("node").sortWithinPartitions("node", "range").select("node.a", "node.b", "ids")
    return in_order.mapInArrow(digest, "a long, b long, ends string").select(F.struct("a", "b").alias("node"), "ends")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn",
                role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row for each distinct opening, from no turn at all to whole conversations.

    Returns ``conv_id`` (the smallest conversation that opens so), ``depth`` (turns), ``parent_conv_id``
    (that of the opening without its last turn, null at the top), ``n_convs`` (conversations that open
    so), ``n_children`` (different next turns), ``n_leaves`` (openings below, itself included, that
    nothing follows), ``saved_tokens`` (words that need no second processing if every shared turn of the
    subtree is processed once) and ``ends_sha256`` (of the ids, ascending and joined by commas, of the
    conversations that end here).

    ``conversations`` may name conversations that have no turns; these end at the top. Ids are
    integers; turns without one belong to no conversation. Turns go by number, null first; those
    of equal number, repeated rows included, follow each other in an order that depends on their role and
    text only. Null roles and texts count as empty. Without conversations there are no rows.
    """
    scratch = Scratch(turns.sparkSession, "prefix-trie")
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    rows = scratch.write(turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(turn_col).alias("turn"),
        F.coalesce(F.floor(F.col(turn_col) / SPAN), F.lit(-2 ** 62)).alias("span"), word_count(text).alias("words"),
        F.xxhash64(F.lit(1), role, text).alias("a"), F.xxhash64(F.lit(2), role, text).alias("b")))
    known = rows.select("id", F.lit(1).alias("turns"))
    if conversations is not None:
        known = known.unionByName(conversations.where(F.col(id_col).isNotNull()).select(
            F.col(id_col).cast("long").alias("id"), F.lit(0).alias("turns")))
    top = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    starts = known.groupBy("id").agg(F.sum("turns").alias("length")).select(
        "id", F.lit(0).cast("long").alias("depth"), "length", top.alias("node"),
        F.lit(None).cast("struct<a: long, b: long>").alias("parent"), F.lit(0).cast("long").alias("words"))
    openings = scratch.write(_openings(rows, scratch).unionByName(starts))
    nodes = scratch.write(openings.groupBy("node").agg(
        F.min("id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"),
        F.count(F.lit(1)).alias("n_convs"), (F.max("words") * (F.count(F.lit(1)) - 1)).alias("saved_tokens"),
        F.min((F.col("depth") == F.col("length")).cast("long")).alias("n_leaves"),
        F.sum(F.col("length") - F.col("depth") + 1).alias("weight")))
    everything = nodes.where("depth = 0").select("weight").first()
    own = F.col("id") == F.col("conv_id")
    paths = scratch.write(openings.join(nodes.select(F.col("conv_id").alias("id")).distinct(), "id", "left_semi").select("id", "node")
             .join(nodes, "node").select(
                 "id", "depth", "node", "parent", "weight", own.alias("own"), top.alias("part"),
                 F.lit(everything.weight if everything else 0).alias("total"),
                 *[F.when(own, F.col(v)).otherwise(0).alias(v) for v in ("n_leaves", "saved_tokens")]))
    sums = _subtree_sums(paths, ["n_leaves", "saved_tokens"], scratch) if everything else nodes.select("node", "n_leaves", "saved_tokens")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    return (nodes.drop("n_leaves", "saved_tokens", "weight").join(sums, "node").join(children, "node", "left")
            .join(_ends(openings), "node", "left").join(parents, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
                    "n_leaves", "saved_tokens", F.coalesce("ends", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
