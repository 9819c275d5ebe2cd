"""Trie of the turns that conversations begin with, and what storing shared beginnings once would save.

A node stands for a distinct sequence of first turns. What lies below a node
is read off an Euler tour: every node has an arc that enters it and one that
leaves it, and its subtree is what the tour passes between them. The arcs form
a linked list; its ranks put them in order, and running sums along the tour
give the leaves and savings of all subtrees at once, however deep they are.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.llm.common import measured_side
from storeline.llm.list_ranking import rank_list
from storeline.llm.running import running_sums
from storeline.session import cut_lineage


class Trie(NamedTuple):
    """``nodes`` has one row per node; ``ends`` (conv_id, node) says where each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, key, other_key, above, other_above, chars): the first ``depth`` turns of each conversation.

    A sequence is known by two sums of 64-bit hashes of its turns and their
    places; ``above`` is the sum without the last turn.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(role, text).alias("one"), F.xxhash64(text, role).alias("two"),
        F.char_length(text).cast("long").alias("chars"))
    placed = running_sums(hashed, ["conv_id"], ["turn", "one", "two"], {"depth": F.lit(1).cast("long")})
    exact = {"one": F.xxhash64("depth", "one", "two").cast("decimal(20,0)"),
             "two": F.xxhash64("two", "depth", "one").cast("decimal(20,0)")}
    keyed = placed.select("conv_id", "depth", "chars", *(value.alias(name) for name, value in exact.items()))
    summed = running_sums(keyed, ["conv_id"], ["depth"], {"key": F.col("one"), "other_key": F.col("two")})
    return summed.select("conv_id", "depth", "chars", *(F.col(name).cast("decimal(38,0)") for name in ("key", "other_key")),
                         (F.col("key") - F.col("one")).cast("decimal(38,0)").alias("above"),
                         (F.col("other_key") - F.col("two")).cast("decimal(38,0)").alias("other_above"))


def tour_links(nodes: DataFrame, children: DataFrame) -> DataFrame:
    """(element, next) for the arcs of the tour: 2 * node enters a node, 2 * node + 1 leaves it.

    Children are visited by their smallest conversation.
    """
    placed = cut_lineage(running_sums(children.select("node", "parent", "conv_id"), ["parent"], ["conv_id"],
                                      {"place": F.lit(1).cast("long")}))
    later = placed.select(F.col("parent").alias("_parent"), (F.col("place") - 1).alias("_place"), F.col("node").alias("_next"))
    enter, leave = lambda name: F.col(name) * 2, lambda name: F.col(name) * 2 + 1
    down = placed.where("place = 1").select(enter("parent").alias("element"), enter("node").alias("next"))
    onward = (placed.join(later, (F.col("parent") == F.col("_parent")) & (F.col("place") == F.col("_place")), "left")
              .select(leave("node").alias("element"), F.coalesce(enter("_next"), leave("parent")).alias("next")))
    turning = nodes.where("n_children = 0").select(enter("node").alias("element"), leave("node").alias("next"))
    end = nodes.where("depth = 0").select(leave("node").alias("element"), F.lit(None).cast("long").alias("next"))
    return down.unionByName(onward).unionByName(turning).unionByName(end)


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """Trie of ``turns`` (conv_id, turn, role, text), with a node for the empty beginning that all share.

    ``conversations`` (conv_id) may name further ones that have no turns. Turns
    come by ``turn``, null first; turns with equal numbers by a hash of role
    and text. Repeated rows are turns of their own, a null role or text is
    empty, and rows without a conv_id belong to no conversation.

    A node has the smallest ``conv_id`` that begins with it, its ``depth`` in
    turns, the ``parent`` node and its ``parent_conv_id`` (null for the root),
    the number of conversations, children and leaves below, and
    ``saved_chars``: the characters saved in its subtree, itself included, if
    each node's last turn is stored once instead of once a conversation.
    Without conversations there are no nodes.
    """
    prefixes = cut_lineage(turn_prefixes(turns))
    lengths = prefixes.groupBy("conv_id").agg(F.max(F.struct("depth", "key", "other_key")).alias("end"))
    ids = lengths.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.select("conv_id").where("conv_id is not null")).distinct()
    ids, no_key = cut_lineage(ids), F.lit(0).cast("decimal(38,0)")
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0").select(
        F.lit(0).cast("long").alias("depth"), no_key.alias("key"), no_key.alias("other_key"), "conv_id", "n_convs",
        no_key.alias("above"), no_key.alias("other_above"), F.lit(0).cast("long").alias("chars"))
    nodes = prefixes.groupBy("depth", "key", "other_key").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.min("above").alias("above"),
        F.min("other_above").alias("other_above"), F.max("chars").alias("chars")).unionByName(root)
    # Numbers follow conversations, so the arcs of a conversation's turns are mostly ranked in one task.
    nodes = cut_lineage(nodes.repartitionByRange("conv_id", "depth").sortWithinPartitions("conv_id", "depth")
                        .withColumn("node", F.monotonically_increasing_id()))
    known = nodes.select(F.col("depth").alias("_depth"), F.col("key").alias("_key"), F.col("other_key").alias("_other"),
                         F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    above = ((F.col("depth") - 1 == F.col("_depth")) & (F.col("above") == F.col("_key"))
             & (F.col("other_above") == F.col("_other")))
    family = nodes.join(measured_side(known), above, "left").drop("_depth", "_key", "_other")
    counts = family.where("parent is not null").groupBy(F.col("parent").alias("_node")).agg(F.count(F.lit(1)).alias("n_children"))
    family = cut_lineage(family.join(counts, F.col("node") == F.col("_node"), "left").drop("_node").fillna(0, ["n_children"]))

    tour = rank_list(tour_links(family, family.where("parent is not null")))
    arcs = tour.select(F.expr("element div 2").alias("_node"), (F.col("element") % 2 == 1).alias("leaves_it"), "position")
    own = {"leaf": F.when(F.col("leaves_it"), 0).otherwise((F.col("n_children") == 0).cast("long")),
           "saving": F.when(F.col("leaves_it"), 0).otherwise((F.col("n_convs") - 1) * F.col("chars"))}
    passed = (arcs.join(family.select("node", "n_children", "n_convs", "chars"), F.col("_node") == F.col("node"))
              .select("node", "leaves_it", "position", *(value.alias(name) for name, value in own.items())))
    summed = running_sums(passed, [], ["position"], {"leaf_sum": F.col("leaf"), "saving_sum": F.col("saving")})
    between = lambda total, value: F.sum(F.when(F.col("leaves_it"), F.col(total)).otherwise(F.col(value) - F.col(total)))
    subtrees = summed.groupBy(F.col("node").alias("_node")).agg(
        between("leaf_sum", "leaf").alias("n_leaves"), between("saving_sum", "saving").alias("saved_chars"))
    finished = family.join(subtrees, F.col("node") == F.col("_node")).select(
        "node", "parent", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars")

    keys = nodes.select(F.col("depth").alias("_depth"), F.col("key").alias("_key"), F.col("other_key").alias("_other"), "node")
    last = (ids.join(lengths.withColumnRenamed("conv_id", "_conv"), F.col("conv_id") == F.col("_conv"), "left")
            .select("conv_id", F.coalesce("end.depth", F.lit(0)).alias("depth"), F.coalesce("end.key", no_key).alias("key"),
                    F.coalesce("end.other_key", no_key).alias("other_key")))
    ends = last.join(measured_side(keys), (F.col("depth") == F.col("_depth")) & (F.col("key") == F.col("_key"))
                     & (F.col("other_key") == F.col("_other"))).select("conv_id", "node")
    return Trie(finished, ends)
