"""Set similarity search over shingle sets, using many small count-vector R-trees.

A single tree over all sets would not fit in one task, and probing every tree with every set would be quadratic. Prefix
filtering selects candidates with no false negatives: with shingles ordered by ascending frequency, any two similar
sets share a shingle in their prefixes.

1. Assign each set to a home *cell*, keyed by its most frequent prefix shingle. It also probes the cells whose sets
   share a prefix shingle with it. This co-locates near-duplicates, which are sent to a tree about once each.
2. Index the most central sets of each cell, usually all of them, in an initial tree. All other candidates probe it.
3. Index the remaining sets of an oversized cell in additional trees, grouped by their current connected component.
   Probes skip their own component, so a very large cluster of near-duplicates costs one search per member.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    max_by,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from millrace.llm.components import connected_components
from millrace.llm.corpus import materialize_lookup, materialize
from millrace.llm.count_tree import connect_similar, is_similar

# Capacity of a tree, in sets and in total shingles. The same limits apply to each salted bucket of probes.
TREE_SETS = 128
TREE_SHINGLES = 2**20

# Sets share a size band if their sizes differ by less than about this factor.
_BAND_WIDTH = 1.005

# Sentinel ``family`` value for sets whose components are too small to fill a tree.
_MIXED = -1


def find_similar_components(
    sets: DataFrame, threshold: Fraction, tree_sets: int = TREE_SETS
) -> DataFrame:
    """Return each ``node`` connected to a smaller one, with the smallest node of its component as ``root``.

    ``sets`` must be materialized and contain ``node, n_shingles, shingles``.
    """
    load = least(
        greatest(lit(1 / tree_sets), col("n_shingles") / TREE_SHINGLES), lit(1.0)
    )
    postings = _postings(sets, threshold)
    candidates = materialize(_cell_visits(postings).withColumn("load", load), "visits")
    cell_loads = (
        candidates.filter("home")
        .groupBy("cell")
        .agg(F.sum("load").alias("load"), F.max("load").alias("heaviest"))
    )
    oversized_cells = materialize_lookup(
        cell_loads.filter("load > 1").selectExpr(
            "cell", "floor(1 / heaviest) AS seats"
        ),
        "crowded",
    )

    initial_trees = materialize(
        _build_initial_trees(candidates.join(oversized_cells, "cell", "left")),
        "first-trees",
    )
    roots = connected_components(_search(initial_trees, sets, threshold))
    if oversized_cells.isEmpty():
        return roots

    unindexed = initial_trees.filter("seats IS NOT NULL AND NOT indexed").drop(
        "tree", "seats", "indexed"
    )
    unindexed = materialize(
        unindexed.join(roots, "node", "left").withColumn(
            "root", coalesce("root", "node")
        ),
        "rest",
    )
    remaining_trees = _build_remaining_trees(
        _unresolved_groups(unindexed, postings), threshold
    )
    return connected_components(roots.union(_search(remaining_trees, sets, threshold)))


def _prefix_shingles(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's prefix: the shared shingles that could be its rarest in common with a similar set.

    ``remaining`` counts the set's shingles from that one onward, an upper bound on the overlap in that case.
    """
    exploded = sets.select("node", "n_shingles", explode("shingles").alias("shingle"))
    shared_shingles = materialize(
        exploded.groupBy("shingle").count().filter("count > 1"), "shared-shingles"
    ).hint("merge")
    frequency_window = Window.partitionBy("node").orderBy(
        desc("count"), desc("shingle")
    )
    ranked = exploded.join(shared_shingles, "shingle").withColumn(
        "remaining", row_number().over(frequency_window).cast("long")
    )
    in_prefix = is_similar(
        col("remaining"), col("remaining") + col("n_shingles"), threshold
    )
    return ranked.filter(in_prefix).drop("count")


def _postings(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the prefix shingles shared with a set small enough to match, plus each set's home cell (``own_cell``)."""
    prefixes = materialize(_prefix_shingles(sets, threshold), "prefixes")
    shingle_stats = prefixes.groupBy("shingle").agg(
        count("*").alias("sets"), F.min("n_shingles").alias("smallest")
    )
    postings = prefixes.join(
        materialize_lookup(shingle_stats.filter("sets > 1"), "prefix-usage"), "shingle"
    ).filter(
        is_similar(col("remaining"), col("n_shingles") + col("smallest"), threshold)
    )
    home_cell = F.max(struct("sets", "shingle")).over(Window.partitionBy("node"))
    return materialize(
        postings.withColumn("own_cell", home_cell).drop("sets", "smallest"), "postings"
    )


def _cell_visits(postings: DataFrame) -> DataFrame:
    """Return one row per set and ``cell`` to probe, with the maximum possible overlap there as ``remaining``."""
    cells = materialize_lookup(
        postings.select("shingle", col("own_cell").alias("other_cell")).distinct(),
        "cells",
    )
    # Compare each pair of cells in one direction: sets from the less frequent cell probe the more frequent one.
    candidates = postings.join(cells, "shingle").filter("other_cell >= own_cell")
    cell = col("other_cell.shingle").alias("cell")
    is_home = expr("other_cell = own_cell").alias("home")
    centrality = expr(
        "max(if(shingle = own_cell.shingle, remaining / n_shingles, 0))"
    ).alias("centrality")
    return candidates.groupBy(cell, is_home, "node", "n_shingles").agg(
        F.max("remaining").alias("remaining"), centrality
    )


def _build_initial_trees(candidates: DataFrame) -> DataFrame:
    """Mark one home set per tree slot as ``indexed``, preferring the most central (fewest shingles specific to it)."""
    slot = coalesce(pmod(xxhash64("node"), "seats"), "node")
    most_central = max_by("node", struct("centrality", -col("node"))).alias("node")
    representatives = candidates.filter("home").groupBy("cell", slot).agg(most_central)
    flagged = candidates.join(
        representatives.select("cell", "node", lit(True).alias("indexed")),
        ["cell", "node"],
        "left",
    )
    return (
        flagged.fillna({"indexed": False})
        .withColumn("tree", col("cell"))
        .drop("centrality")
    )


def _unresolved_groups(unindexed: DataFrame, postings: DataFrame) -> DataFrame:
    """Return the members of each ``group`` that still contains multiple components.

    Each cell is kept as one group or split by prefix shingle, whichever has the lower estimated cost. One group suits
    long documents, which share many prefix shingles. Splitting suits large cells where few sets share each shingle.
    """
    by_cell = unindexed.withColumn("shingle", lit(None).cast("long"))
    by_shingle = unindexed.drop("remaining").join(
        postings.select("node", "shingle", "remaining"), "node"
    )
    members = by_cell.unionByName(by_shingle).withColumn(
        "group", struct("cell", "shingle")
    )

    home_load = F.sum(when(col("home"), col("load"))).alias("residents")
    components = members.groupBy("group", "root").agg(
        F.sum("load").alias("load"), home_load
    )
    cost = F.sum("load") + (F.sum("load") - F.max("load")) * F.sum("residents")
    groups = components.groupBy("group").agg(when(count("*") > 1, cost).alias("work"))
    groups = materialize(
        groups.dropna().selectExpr(
            "*", "group.cell", "group.shingle IS NULL AS is_whole"
        ),
        "groups",
    )

    is_unsplit_cheaper = (
        F.sum(when(col("is_whole"), col("work")).otherwise(-col("work"))) < 0
    )
    strategies = materialize_lookup(
        groups.groupBy("cell").agg(is_unsplit_cheaper.alias("is_whole")), "choices"
    )
    selected_groups = materialize_lookup(
        groups.join(strategies, ["cell", "is_whole"]).select("group"), "chosen-groups"
    )
    return materialize(
        members.join(selected_groups, "group").drop("cell", "shingle"), "members"
    )


def _build_remaining_trees(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Partition each group's home sets into trees, and add as probes the members that could find a new match there.

    A component large enough to fill a tree gets its own ``family``, with one bucket (``shelf``) per size ``band``.
    All other components share a single bucket.
    """
    large_components = (
        members.filter("home")
        .groupBy("group", "root")
        .agg(F.sum("load").alias("load"))
        .filter("load >= 1")
    )
    family_lookup = materialize_lookup(
        large_components.select("group", "root", col("root").alias("family")),
        "families",
    )
    band = (
        when(col("family").isNotNull(), floor(log(_BAND_WIDTH, "n_shingles")))
        .otherwise(0)
        .alias("band")
    )
    home_bucket = struct(coalesce("family", lit(_MIXED)).alias("family"), band)
    members = members.join(family_lookup, ["group", "root"], "left").withColumn(
        "own_shelf", home_bucket
    )

    buckets = members.filter("home").groupBy("group", col("own_shelf").alias("shelf"))
    buckets = buckets.agg(
        ceil(F.sum("load")).alias("parts"),
        F.min("n_shingles").alias("smallest"),
        F.max("remaining").alias("most"),
    )
    candidates = members.join(materialize_lookup(buckets, "shelves"), "group")

    home_partition = pmod(xxhash64("node"), "parts")
    last_partition = col("parts") - 1
    is_home_bucket = expr("home AND shelf = own_shelf")
    is_mixed = col("shelf.family") == _MIXED
    can_match = is_similar(
        least("remaining", "most"), col("n_shingles") + col("smallest"), threshold
    )
    # Each pair of home sets needs only one comparison, so a set probes only the buckets and partitions after its own.
    should_probe = (is_mixed | expr("shelf.family != own_shelf.family")) & expr(
        "NOT home OR shelf > own_shelf"
    )
    target_partitions = (
        when(is_home_bucket & is_mixed, sequence(home_partition, last_partition))
        .when(is_home_bucket, array(home_partition))
        .when(should_probe & can_match, sequence(lit(0), last_partition))
    )
    is_indexed = is_home_bucket & (col("part") == home_partition)
    assignments = candidates.withColumn("part", explode(target_partitions)).select(
        struct("group", "shelf", "part").alias("tree"),
        "node",
        "load",
        is_indexed.alias("indexed"),
    )
    assignments = materialize(assignments, "further-trees")
    trees_to_search = (
        assignments.filter(~col("indexed") | (col("tree.shelf.family") == _MIXED))
        .select("tree")
        .distinct()
    )
    return assignments.join(
        materialize_lookup(trees_to_search, "searched-trees"), "tree"
    )


def _search(members: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Build each ``tree`` from its ``indexed`` members, probe it with all members and return ``node, root`` edges.

    Probes are salted into buckets (``lane``) of bounded size, and the tree is replicated to each bucket.
    """
    salt_counts = (
        members.filter("NOT indexed")
        .groupBy("tree")
        .agg(ceil(F.sum("load")).alias("lanes"))
    )
    with_salt_counts = members.join(
        materialize_lookup(salt_counts.filter("lanes > 1"), "lanes"), "tree", "left"
    ).fillna({"lanes": 1})
    all_salts = sequence(lit(0), col("lanes") - 1)
    probe_salt = array(pmod(F.hash("node"), "lanes"))
    salt = explode(when(col("indexed"), all_salts).otherwise(probe_salt))
    salted = with_salt_counts.select("tree", salt.alias("lane"), "node", "indexed")
    buckets = salted.join(
        sets.select("node", "shingles").hint("merge"), "node"
    ).groupBy("tree", "lane")

    def search_bucket(bucket: pa.Table) -> pa.Table:
        nodes = bucket["node"].to_numpy()
        is_indexed = bucket["indexed"].to_numpy()
        order = np.lexsort([nodes, ~is_indexed])
        shingles = bucket["shingles"].combine_chunks()
        values = shingles.values.to_numpy()
        offsets = shingles.offsets.to_numpy()
        sorted_sets = [values[offsets[i] : offsets[i + 1]] for i in order]
        nodes = nodes[order]
        roots = nodes[connect_similar(sorted_sets, is_indexed.sum(), threshold)]
        is_linked = roots != nodes
        return pa.table({"node": nodes[is_linked], "root": roots[is_linked]})

    return buckets.applyInArrow(search_bucket, "node long, root long")
