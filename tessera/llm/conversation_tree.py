"""The tree of all conversation prefixes, with totals over every subtree.

Conversations that begin with the same turns share nodes, so a turn that many repeat is one node. Totals
over subtrees are added up by centroid decomposition. A tree is cut at its centroid, the deepest node
below which half of its weight or more lies: the parts below it and the rest above it are trees of at
most half the weight, which are cut in turn. Once small enough, trees are added up in one task each.
The total below a centroid also counts for the nodes on the path from it to the top of its tree, which
are the centroid's own earlier turns. So neither a long conversation nor a node that all share needs
more steps than the logarithm of the table's size.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.components import Scratch, written

#: Weight of a tree, in turns, up to which one task adds it up.
TREE_TURNS = 2000
#: Turns of one conversation that are numbered together, if their numbers follow each other.
BLOCK = 1024


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``at`` (1-based place by ``turn``, null first), ``role`` and ``text``, nulls of these empty.

    Repeated turns of a conversation all stay, ordered by role and text.
    """
    rows = conversations.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")],
                                F.floor(F.col("turn") / BLOCK).alias("block"))
    counts = rows.groupBy("conv_id", "block").agg(F.count(F.lit(1)).alias("held"))
    before = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("block")).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(F.col("conv_id").alias("_conv"), F.col("block").alias("_block"),
                           F.coalesce(F.sum("held").over(before), F.lit(0)).alias("start"))
    order = Window.partitionBy("conv_id", "block").orderBy(F.asc_nulls_first("turn"), "role", "text")
    rows = rows.withColumn("place", F.row_number().over(order))
    rows = rows.join(starts, F.col("conv_id").eqNullSafe(F.col("_conv")) & F.col("block").eqNullSafe(F.col("_block")))
    return rows.select("conv_id", (F.col("start") + F.col("place")).alias("at"), "role", "text")


def _prefixes(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """Each conversation's prefix at every depth: ``conv_id``, ``at``, ``chars`` of the last turn and ``left``, turns from it on.

    ``x`` and ``y`` together name the prefix: each turn is hashed with its place, and the hashes are
    combined up to it. Depth 0 is the root, which every conversation has.
    """
    rows = turns.select("conv_id", F.col("at").cast("long"), F.char_length("text").cast("long").alias("chars"),
                        F.xxhash64("at", "role", "text").alias("x"), F.xxhash64("text", "role", "at").alias("y"))
    rows = rows.unionByName(ids.select("conv_id").distinct().selectExpr("conv_id", "0L at", "0L chars", "0L x", "0L y"))
    rows = rows.withColumn("block", F.floor(F.col("at") / BLOCK))
    blocks = rows.groupBy("conv_id", "block").agg(F.bit_xor("x").alias("bx"), F.bit_xor("y").alias("by"), F.count(F.lit(1)).alias("held"))
    whole = Window.partitionBy("conv_id")
    before = whole.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("conv_id", "block", *[F.coalesce(F.bit_xor(c).over(before), F.lit(0)).alias(c) for c in ("bx", "by")],
                           F.sum("held").over(whole).alias("length"))
    inside = Window.partitionBy("conv_id", "block").orderBy("at")
    rows = rows.withColumns({c: F.bit_xor(c).over(inside) for c in ("x", "y")}).join(blocks, ["conv_id", "block"])
    return rows.select("conv_id", "at", "chars", F.col("x").bitwiseXOR(F.col("bx")).alias("x"),
                       F.col("y").bitwiseXOR(F.col("by")).alias("y"), (F.col("length") - F.col("at")).alias("left"))


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For ``mapInArrow`` over whole trees, deepest nodes first: totals of ``leaves`` and ``saved`` below each node."""
    tree, below = None, {}
    for batch in batches:
        out = []
        for top, top_depth, conv, depth, parent, leaves, saved in zip(*(c.to_pylist() for c in batch.columns[:7])):
            if tree != (top, top_depth):
                tree, below = (top, top_depth), {}
            more = below.pop((conv, depth), (0, 0))
            leaves, saved = leaves + more[0], saved + more[1]
            before = below.get((parent, depth - 1), (0, 0))
            below[parent, depth - 1] = before[0] + leaves, before[1] + saved
            out.append((leaves, saved))
        leaves, saved = (pa.array(c, pa.int64()) for c in (zip(*out) if out else ((), ())))
        yield pa.record_batch([*batch.columns[2:4], leaves, saved, *batch.columns[7:]],
                              ["conv_id", "depth", "leaves", "saved", "cut_leaves", "cut_saved"])


def _subtree_totals(nodes: DataFrame, paths: DataFrame, scratch: Scratch) -> DataFrame:
    """``leaves`` and ``saved`` of ``nodes``, added up over the subtree of each: ``conv_id``, ``depth`` and the totals.

    ``weight`` is the number of turns in a node's subtree, over all conversations. ``paths`` has the node
    (``least``, ``at``) at every depth of each conversation, and its parent's ``up``.
    """
    tree = ["top", "top_depth"]
    trees = nodes.select(*[F.lit(0).cast("long").alias(c) for c in tree], "conv_id", "depth", "parent", "leaves", "saved",
                         *[F.lit(0).cast("long").alias(c) for c in ("cut_leaves", "cut_saved")], "weight")
    trees = scratch.write(trees, "trees")
    columns, done = trees.columns, []
    steps = paths.select(F.col("conv_id").alias("_conv"), F.col("at").alias("_at"), "least", "up")
    while True:
        whole = scratch.write(trees.groupBy(*tree).agg(F.max("weight").alias("whole")).where(F.col("whole") > TREE_TURNS), "large-trees")
        if whole.isEmpty():
            break
        large = trees.join(whole, tree)
        deepest = F.min_by(F.struct("conv_id", "depth", "weight"), "weight")
        centroids = large.where(F.col("weight") * 2 >= F.col("whole")).groupBy(*tree).agg(deepest.alias("c"))
        # One step of a path tells where a node lies: for nodes deeper than the centroid, the first of
        # their own path below its depth; for others, the centroid's own at their depth.
        deeper = F.col("depth") > F.col("c.depth")
        placed = trees.join(centroids, tree, "left").withColumns({
            "look": F.when(deeper, F.col("conv_id")).otherwise(F.col("c.conv_id")),
            "look_at": F.when(deeper, F.col("c.depth") + 1).otherwise(F.col("depth"))})
        placed = placed.join(steps, (F.col("look") == F.col("_conv")) & (F.col("look_at") == F.col("_at")), "left")
        on_path = ~deeper & (F.col("least") == F.col("conv_id"))
        side = (F.when(deeper & (F.col("up") == F.col("c.conv_id")), "below")
                .when(on_path & (F.col("depth") == F.col("c.depth")), "centroid").when(on_path, "path").otherwise("rest"))
        placed = scratch.write(placed.withColumn("side", side).select(*columns, "c", "least", "side"), "cut-trees")
        totals = placed.where("side in ('below', 'centroid')").groupBy(*tree).agg(
            F.sum("leaves").alias("all_leaves"), F.sum("saved").alias("all_saved"))
        path = F.col("side") == "path"
        moved = placed.join(totals, tree, "left").withColumns({
            "cut_leaves": F.col("cut_leaves") + F.when(path, F.col("all_leaves")).otherwise(0),
            "cut_saved": F.col("cut_saved") + F.when(path, F.col("all_saved")).otherwise(0),
            "weight": F.col("weight") - F.when(path, F.col("c.weight")).otherwise(0)})
        moved = scratch.write(moved, "moved-nodes")
        done.append(moved.where("side = 'centroid'").select("conv_id", "depth", F.col("all_leaves").alias("leaves"),
                                                            F.col("all_saved").alias("saved"), "cut_leaves", "cut_saved"))
        below = F.col("side") == "below"
        trees = moved.where("side <> 'centroid'").withColumns({
            "top": F.when(below, F.col("least")).otherwise(F.col("top")),
            "top_depth": F.when(below, F.col("c.depth") + 1).otherwise(F.col("top_depth"))}).select(*columns)
        trees = scratch.write(trees, "trees")
    result = trees.drop("weight").repartition(*tree).sortWithinPartitions(*tree, F.desc("depth")).mapInArrow(
        _add_up, "conv_id bigint, depth bigint, leaves bigint, saved bigint, cut_leaves bigint, cut_saved bigint")
    for part in done:
        result = result.unionByName(part)
    return result.select("conv_id", "depth", (F.col("leaves") + F.col("cut_leaves")).alias("leaves"),
                         (F.col("saved") + F.col("cut_saved")).alias("saved"))


def prefix_tree(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """One row for each distinct sequence of first turns, from the root, which has none.

    ``turns`` are ``numbered_turns``; ``ids`` names all conversations in ``conv_id``, those without turns
    too. Conversations without an id are left out; other columns are ignored.

    A node is named by ``conv_id``, the smallest conversation that begins so, and ``depth``. It has its
    parent's ``parent_conv_id`` (null for the root), ``n_convs`` that begin so, ``n_children``, ``n_leaves``
    (nodes without children in its subtree, which includes the node), ``saved_tokens`` (characters that the
    subtree's conversations need not repeat), and ``ends_sha256``, the digest of the ids that end here. These
    ids are gathered and sorted in one task for each node, because a digest needs them in order.
    """
    node = ["conv_id", "depth"]
    with Scratch(turns.sparkSession) as scratch:
        rows = scratch.write(_prefixes(turns.where("conv_id is not null"), ids.where("conv_id is not null")), "prefixes")
        nodes = scratch.write(rows.groupBy("at", "x", "y").agg(
            F.min("conv_id").alias("least"), F.count(F.lit(1)).alias("n_convs"), F.max("chars").alias("chars"),
            F.sum("left").alias("weight")), "nodes")
        paths = scratch.write(rows.join(nodes.select("at", "x", "y", "least"), ["at", "x", "y"]).select("conv_id", "at", "least", "left"), "paths")
        above = paths.select("conv_id", (F.col("at") + 1).alias("depth"), F.col("least").alias("parent"))
        nodes = nodes.select(F.col("least").alias("conv_id"), F.col("at").alias("depth"), "n_convs", "chars", "weight")
        nodes = scratch.write(nodes.join(above, node, "left"), "parents")
        ends = paths.where("left = 1").groupBy(F.col("least").alias("conv_id"), F.col("at").alias("depth")).agg(
            F.array_sort(F.collect_list("conv_id")).cast("array<string>").alias("ends"))
        children = nodes.groupBy(F.col("parent").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count(F.lit(1)).alias("n_children"))
        nodes = nodes.join(children.where("conv_id is not null"), node, "left").join(ends, node, "left").select(
            *node, "parent", "n_convs", "weight", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
            ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"), F.sha2(F.coalesce(F.array_join("ends", ","), F.lit("")), 256).alias("ends_sha256"))
        nodes = scratch.write(nodes.withColumn("leaves", (F.col("n_children") == 0).cast("long")), "tree-nodes")
        parents = nodes.select(F.col("conv_id").alias("least"), F.col("depth").alias("at"), F.col("parent").alias("up"))
        paths = scratch.write(paths.join(parents, ["least", "at"]).select("conv_id", "at", "least", "up"), "path-steps")
        totals = _subtree_totals(nodes, paths, scratch)
        return written(nodes.drop("leaves", "saved").join(totals, node).select(
            *node, F.col("parent").alias("parent_conv_id"), "n_convs", "n_children", F.col("leaves").alias("n_leaves"),
            F.col("saved").alias("saved_tokens"), "ends_sha256"), "conversation-tree")
