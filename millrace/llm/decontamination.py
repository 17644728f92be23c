"""Detect benchmark contamination in documents using only DataFrame functions.

Each benchmark item is compared with every sliding window of the same word count in a document, or with the whole
document if it is shorter. A window matches if the exact weighted Jaccard similarity of their shingles is at least
``threshold``. Prefix filtering on each item's rarest shingles finds every such window. The Hamming distance between
their SimHashes is reported, but is not bounded by the similarity.

Shingles are weighted by inverse item frequency, so a question template shared by many items does not cause a match.
There is one window per word offset and item size. Windows consisting mostly of shingles absent from the benchmark
cannot pass verification, so they are pruned before fingerprinting without affecting the result.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    floor,
    get,
    lead,
    least,
    lit,
    log2,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from millrace.llm import simhash
from millrace.llm.corpus import (
    materialize_lookup,
    shuffle_partitions,
    materialize,
    select_texts,
    text_or_empty,
    exclude_documents,
)
from millrace.operators.execution import with_columns_once

_WORD = r"[\p{L}\p{M}\p{N}]+"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 3,
    threshold: float = 0.6,
    radius: int | None = None,
    blocks: int = 8,
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id, text``) it contains, verbatim or slightly edited.

    The columns are ``doc_id, item_id`` and, for the most similar window (earliest on ties), ``start_word, n_words,
    hamming, similarity``. Uncontaminated documents are omitted. Words are case-insensitive runs of letters and digits.

    Null texts and items with fewer than ``shingle_words`` words never match. A document shorter than the item is
    treated as a single window. Duplicate rows in either table are reported once, and null ids are reported as null.

    If ``radius`` is set, a window's SimHash must also be within that Hamming distance of the item's. The search uses
    multi-index hashing over ``blocks`` fingerprint blocks, and can miss edited items that meet the threshold.
    """
    return _match_benchmark_items(
        docs, benchmark, shingle_words, threshold, radius, blocks
    ).drop("identity")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 3,
    threshold: float = 0.6,
    radius: int | None = None,
    blocks: int = 8,
) -> DataFrame:
    """Drop the documents flagged by :func:`find_contamination`, preserving all columns."""
    return exclude_documents(
        docs,
        _match_benchmark_items(
            docs, benchmark, shingle_words, threshold, radius, blocks
        ),
    )


def _match_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int,
    threshold: float,
    radius: int | None,
    blocks: int,
) -> DataFrame:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )
    flip_masks = [] if radius is None else simhash.block_flips(radius, blocks)
    items, weights, max_weight = _weighted_items(benchmark, width)
    # Safe to collect: a benchmark of n words has fewer than sqrt(2n) distinct item sizes.
    min_weight_by_size = dict(
        items.groupBy("size").min("item_weight").orderBy("size").collect()
    ) or {1: 1}

    texts = select_texts(docs).drop("doc_id")
    # Derive the minimum overlap from weight, not size: a short document may have only an item's top-weighted shingles.
    min_overlap = max(
        1, math.floor(threshold * min(min_weight_by_size.values()) / max_weight)
    )
    candidate_tiles = _candidate_tiles(
        texts, weights, width, threshold, min_overlap, max(min_weight_by_size)
    )
    shingles = _tile_shingles(
        texts.join(materialize_lookup(candidate_tiles, "promising"), "identity"),
        width,
        max(min_weight_by_size),
    )
    tiles = materialize(
        _tile_features(shingles.join(weights, "shingle", "left"), max_weight), "tiles"
    )

    votes = simhash.Votes(capacity=2 * max(min_weight_by_size) * max_weight)
    prefix_sums = _with_prefix_sums(tiles, votes)
    item_lookup = materialize_lookup(items, "item-features")
    if radius is None:
        tile_items = prefix_sums.join(
            _candidate_tile_items(tiles, items, item_lookup, threshold).hint("merge"),
            "tile_id",
        )
        pairs = _with_hamming(
            _window_fingerprints(tile_items, max(min_weight_by_size), threshold, votes)
        )
    else:
        windows = _window_fingerprints(
            _expand_by_item_size(prefix_sums, min_weight_by_size),
            max(min_weight_by_size),
            threshold,
            votes,
        )
        pairs = _join_within_radius(windows, items, radius, blocks, flip_masks)
    candidates = pairs.join(tiles.hint("merge"), "tile_id")
    matches = _with_similarity(candidates, item_lookup).filter(
        col("similarity") >= threshold
    )

    start_word = (
        (col("tile") * max(min_weight_by_size) + col("start"))
        .cast("long")
        .alias("start_word")
    )
    n_words = (F.size("features") + width - 1).cast("long").alias("n_words")
    best = F.min(
        struct(-col("similarity"), start_word, n_words, "hamming", "similarity")
    ).alias("best")
    best_matches = matches.groupBy("identity", "item_id").agg(best)
    return best_matches.select(
        "identity.doc_id",
        "item_id",
        "best.start_word",
        "best.n_words",
        "best.hamming",
        "best.similarity",
        "identity",
    )


def _weighted_items(
    benchmark: DataFrame, width: int
) -> tuple[DataFrame, DataFrame, int]:
    """Return the items with features and fingerprints, the shingle weights, and the weight for unknown shingles."""
    distinct_items = benchmark.select(
        "item_id", text_or_empty(benchmark).alias("text")
    ).distinct()
    indexed_items = materialize(
        distinct_items.withColumn("item", monotonically_increasing_id()), "benchmark"
    )
    num_items = max(indexed_items.count(), 1)
    shingles = _explode_text_shingles(indexed_items, width)

    idf = least(
        floor(log2(num_items / count_distinct("item"))) + 1, lit(simhash.MAX_WEIGHT)
    )
    weights = materialize_lookup(
        shingles.groupBy("shingle").agg(idf.alias("weight")), "weights"
    )
    feature = simhash.feature(col("shingle"), col("weight"))
    weighted_shingles = shingles.join(weights, "shingle").withColumn("feature", feature)
    votes = simhash.Votes(capacity=2**31 - 1)
    aggregated = weighted_shingles.groupBy("item", "item_id").agg(
        count("*").cast("int").alias("size"),
        F.sum("weight").alias("item_weight"),
        sort_array(collect_list("feature")).alias("ordered"),
        votes.sum_of("feature").alias("votes"),
    )
    items = aggregated.withColumns(
        {
            "item_bits": votes.fingerprint("item_weight", "votes"),
            "item_features": simhash.encode_multiset(col("ordered")),
        }
    )
    return (
        materialize(items.drop("votes", "ordered"), "items"),
        weights,
        min(num_items.bit_length(), simhash.MAX_WEIGHT),
    )


def _candidate_tiles(
    texts: DataFrame,
    weights: DataFrame,
    width: int,
    threshold: float,
    min_overlap: int,
    tile_size: int,
) -> DataFrame:
    """Return each document's ``tiles`` (ranges of ``tile_size`` offsets) in which a matching window could start.

    Shingles absent from the benchmark have the maximum weight, so known shingles make up at least a ``threshold``
    fraction of a matching window and number at least ``min_overlap``. If they are split into groups of
    ``min_overlap``, some group spans fewer than ``2 * min_overlap / threshold`` offsets.
    """
    known_shingles = _explode_text_shingles(texts, width).join(
        weights, "shingle", "left_semi"
    )
    span = lead("offset", min_overlap - 1).over(
        Window.partitionBy("identity").orderBy("offset")
    ) - col("offset")
    dense_spans = known_shingles.withColumn("span", span).filter(
        col("span") < 2 * min_overlap / threshold
    )
    candidates = dense_spans.selectExpr(
        "identity",
        f"explode(array(greatest(offset - {tile_size - 1}, 0) DIV {tile_size}, offset DIV {tile_size})) AS tile",
    )
    return candidates.groupBy("identity").agg(
        collect_set(col("tile").cast("int")).alias("tiles")
    )


def _tile_shingles(texts: DataFrame, width: int, tile_size: int) -> DataFrame:
    """Return ``identity, tile, offset, shingle`` rows covering all windows that start in each tile."""
    tiles = _with_words(texts, width).select(
        "identity", "words", explode("tiles").alias("tile")
    )
    tile_words = tiles.withColumn(
        "words",
        F.slice("words", col("tile") * tile_size + 1, 2 * tile_size + width - 2),
    )
    return _explode_word_shingles(
        tile_words.dropDuplicates(["identity", "tile"]), width
    )


def _tile_features(shingles: DataFrame, default_weight: int) -> DataFrame:
    """Return one row per tile with its ordered ``features`` and ``known`` flags marking those in the benchmark."""
    feature = simhash.feature(
        col("shingle"), coalesce("weight", lit(default_weight))
    ).alias("feature")
    entry = struct("offset", feature, col("weight").isNotNull().alias("known"))
    tiles = shingles.groupBy("identity", "tile").agg(
        sort_array(collect_list(entry)).alias("steps")
    )
    return tiles.selectExpr(
        "monotonically_increasing_id() AS tile_id",
        "identity",
        "tile",
        "steps.feature AS features",
        "steps.known",
    )


def _with_prefix_sums(tiles: DataFrame, votes: simhash.Votes) -> DataFrame:
    """Compute each tile's prefix ``sums`` of known weight, total weight and votes, with a leading zero entry."""
    # Tiles are small but expensive to process, so their partitions must not be coalesced by size.
    repartitioned = tiles.repartition(shuffle_partitions(tiles.sparkSession), "tile_id")
    over_clause = "OVER (PARTITION BY tile_id ORDER BY offset ROWS UNBOUNDED PRECEDING)"
    sums = struct(
        expr(
            f"sum(if(known[offset], feature & {simhash.MAX_WEIGHT}, 0)) {over_clause}"
        ).alias("known"),
        expr(f"sum(feature & {simhash.MAX_WEIGHT}) {over_clause}").alias("total"),
        votes.sum_of("feature", over_clause).alias("votes"),
    )
    running_sums = repartitioned.selectExpr(
        "*", "posexplode(features) AS (offset, feature)"
    ).withColumn("sums", sums)
    sorted_sums = sort_array(collect_list(struct("offset", "sums")))
    tile_sums = running_sums.groupBy("tile_id", "tile").agg(sorted_sums.alias("steps"))
    zero_sums = expr(
        f"named_struct('known', 0L, 'total', 0L, 'votes', array_repeat(0L, {votes.words}))"
    )
    return with_columns_once(
        tile_sums, sums=array_prepend("steps.sums", zero_sums)
    ).drop("steps")


def _candidate_tile_items(
    tiles: DataFrame, items: DataFrame, item_lookup: DataFrame, threshold: float
) -> DataFrame:
    """Return tile-item pairs where the tile covers at least ``threshold`` of the item's weight, as a match requires."""
    sorted_tiles = with_columns_once(tiles, ordered=sort_array("features"))
    tile_sets = with_columns_once(
        sorted_tiles, held=simhash.encode_multiset(col("ordered"))
    ).select("tile_id", "held")
    probes = tile_sets.select("tile_id", explode("held").alias("feature"))
    prefix_matches = (
        probes.join(_prefix_features(items, threshold), "feature")
        .select("tile_id", "item")
        .distinct()
    )
    pairs = prefix_matches.join(tile_sets.hint("merge"), "tile_id").join(
        item_lookup, "item"
    )
    overlap_weight = simhash.total_weight(array_intersect("held", "item_features"))
    candidates = with_columns_once(pairs, common=overlap_weight).filter(
        expr("common / item_weight") >= threshold
    )
    return candidates.selectExpr(
        "tile_id", "item", "item_bits", "size", "item_weight AS lightest"
    )


def _prefix_features(items: DataFrame, threshold: float) -> DataFrame:
    """Build the ``item, feature`` prefix index: top-weighted features, enough that the rest cannot match alone."""
    weight = col("feature").bitwiseAND(simhash.MAX_WEIGHT)
    window_spec = Window.partitionBy("item").orderBy(weight, "feature")
    features = items.select(
        "item", "item_weight", explode("item_features").alias("feature")
    )
    cumulative = features.withColumn(
        "share", F.sum(weight).over(window_spec) / col("item_weight")
    )
    return materialize_lookup(
        cumulative.filter(col("share") >= threshold).select("item", "feature"),
        "rarest-features",
    )


def _expand_by_item_size(
    tiles: DataFrame, min_weight_by_size: dict[int, int]
) -> DataFrame:
    """Return one row per tile and item ``size``, with the minimum item weight for that size as ``lightest``."""
    size_structs = ", ".join(
        f"named_struct('size', {size}, 'lightest', {weight}L)"
        for size, weight in min_weight_by_size.items()
    )
    return tiles.selectExpr("*", f"inline(array({size_structs}))")


def _window_fingerprints(
    tiles: DataFrame, tile_size: int, threshold: float, votes: simhash.Votes
) -> DataFrame:
    """Fingerprint each window of length ``size`` whose known shingles could match an item of weight ``lightest``."""
    windows = tiles.selectExpr(
        "*", f"explode(sequence(0, least({tile_size}, size(sums)) - 1)) AS start"
    )
    # If the first tile is shorter than the item, it contains the whole document.
    end = expr("if(tile = 0 AND start = 0, least(size, size(sums) - 1), start + size)")
    start_sums = get("sums", "start")
    end_sums = get("sums", end)
    known_weight = end_sums["known"] - start_sums["known"]
    weight = end_sums["total"] - start_sums["total"]
    candidates = windows.filter(
        known_weight / (weight + col("lightest") - known_weight) >= threshold
    )
    with_votes = with_columns_once(
        candidates, weight=weight, before=start_sums["votes"], after=end_sums["votes"]
    )
    fingerprinted = with_columns_once(
        with_votes, bits=votes.fingerprint("weight", "after", "before")
    )
    return fingerprinted.drop("tile", "sums", "before", "after")


def _join_within_radius(
    windows: DataFrame,
    items: DataFrame,
    radius: int,
    blocks: int,
    flip_masks: list[int],
) -> DataFrame:
    """Join windows to items of the same size whose fingerprints are within Hamming distance ``radius``."""
    item_keys = explode(simhash.block_keys(col("item_bits"), col("size"), blocks))
    entries = items.withColumn("exact", item_keys).withColumn(
        "flip", explode(lit(flip_masks))
    )
    index = materialize_lookup(
        entries.selectExpr("item", "item_bits", "exact ^ flip AS key"), "blocks"
    )

    probes = windows.withColumn(
        "key", explode(simhash.block_keys(col("bits"), col("size"), blocks))
    )
    return (
        _with_hamming(probes.join(index, "key"))
        .filter(col("hamming") <= radius)
        .drop("key")
        .distinct()
    )


def _with_hamming(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("hamming", expr("bit_count(bits ^ item_bits)")).drop(
        "bits", "item_bits"
    )


def _with_similarity(candidates: DataFrame, item_lookup: DataFrame) -> DataFrame:
    items = item_lookup.select("item", "item_id", "item_weight", "item_features")
    windows = candidates.withColumn(
        "features", expr("slice(features, start + 1, size)")
    )
    pairs = with_columns_once(
        windows.join(items, "item"), ordered=sort_array("features")
    )
    overlap_weight = simhash.total_weight(
        array_intersect(simhash.encode_multiset(col("ordered")), "item_features")
    )
    similarity = expr("common / (weight + item_weight - common)")
    return with_columns_once(pairs, common=overlap_weight).withColumn(
        "similarity", similarity
    )


def _with_words(texts: DataFrame, width: int) -> DataFrame:
    """Replace ``text`` with tokenised ``words``, dropping rows too short to form a shingle."""
    tokenised = with_columns_once(
        texts, words=regexp_extract_all(lower("text"), lit(_WORD), 0)
    )
    return tokenised.filter(F.size("words") >= width).drop("text")


def _explode_text_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Explode ``text`` into one row per ``offset`` with its ``shingle``."""
    return _explode_word_shingles(_with_words(texts, width), width)


def _explode_word_shingles(df: DataFrame, width: int) -> DataFrame:
    with_offsets = df.withColumn(
        "offset", explode(sequence(lit(0), F.size("words") - width))
    )
    shingle = xxhash64(*(get("words", col("offset") + i) for i in range(width)))
    return with_offsets.withColumn("shingle", shingle).drop("words")
