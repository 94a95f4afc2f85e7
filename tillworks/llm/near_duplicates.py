"""Near-duplicate detection using similarity sketches, LSH banding, exact verification and connected components.

Identical shingle sets are first deduplicated to one representative. Representatives that share an LSH bucket
become candidates (`suspects`), and only their texts are fetched. Candidate pairs are never materialized. Instead,
candidates are partitioned into size-bounded blocks that co-locate likely duplicates. Each task verifies a tile:
the texts from one or two blocks that share a bucket.

A bucket spanning many blocks is first compared against its first block, so large duplicate groups have linear cost.
Members still in different components are then compared exhaustively, so no candidate is missed. If there is a hot
bucket, texts with too many exclusive shingles to reach the similarity threshold are pruned first.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.nulls import fill_null
from tillworks.llm.columns import sanitize_text
from tillworks.llm.executors import apply_text_udf
from tillworks.llm.resemblance import SIGNATURE_SCHEMA, JaccardMatcher
from tillworks.llm.texts import TextBlock
from tillworks.operators.components import find_connected_components
from tillworks.operators.lookup import broadcast_if_small, lookup
from tillworks.operators.ranking import first_per_key, split_into_sorted_slices
from tillworks.operators.staging import stage

BLOCK_BYTES = 3 << 20
"""Target text size per block. A block may exceed it by at most one text, and a tile holds at most two blocks."""

# Per-row overhead added to each text's size, which also bounds the number of texts in a block.
_BYTES_PER_ROW = 1024

# Bucket size, in blocks, above which counting shingles is cheaper than comparing tiles.
_HOT_BUCKET_BLOCKS = 8


def find_duplicate_groups(
    docs: DataFrame,
    resemblance: JaccardMatcher = JaccardMatcher(),
    identifier: str = "doc_id",
    text: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the component's smallest id) and `kept` for each input row.

    Full texts are compared. Null texts and texts without words never match. Rows with a null id never match
    either; they have no component and are kept. Rows that share an id are treated as one document with multiple
    texts. Other columns are dropped, and empty input produces empty output.
    """
    texts = docs.select(
        F.col(identifier).cast("bigint").alias("doc_id"),
        sanitize_text(text).alias("text"),
    )
    signature = apply_text_udf(
        docs.sparkSession, resemblance.signatures, SIGNATURE_SCHEMA, "text"
    ).alias("signature")
    signatures = stage(
        texts.select("doc_id", signature).select("doc_id", "signature.*")
    )
    valid_signatures = signatures.filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )

    exact_duplicates = broadcast_if_small(_find_exact_duplicates(valid_signatures))
    representatives = valid_signatures.join(
        exact_duplicates, ["doc_id", "digest"], "anti"
    )
    exact_edges = exact_duplicates.select(
        F.col("doc_id").alias("one"), F.col("first_id").alias("other")
    )

    components = signatures.select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id")
    )
    for roots in _merges(representatives, exact_edges, texts, resemblance, block_bytes):
        components = _relabel_components(components, roots)
    return components.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame,
    resemblance: JaccardMatcher = JaccardMatcher(),
    identifier: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each duplicate group, preserving its columns.

    Rows that share an id are deduplicated to one row. Otherwise, rows with a null id or no words are always kept.
    """
    groups = find_duplicate_groups(docs, resemblance, identifier, text).filter(
        F.col("doc_id").isNotNull()
    )
    id_stats = groups.groupBy("doc_id").agg(
        F.count("*").alias("rows"), F.every("kept").alias("kept")
    )
    duplicates = stage(id_stats.filter(~F.col("kept") | (F.col("rows") > 1)))
    join_key = F.col("doc_id").alias(identifier)
    result_df = docs.join(
        broadcast_if_small(duplicates.select(join_key)), identifier, "anti"
    )
    if not (repeated_ids := duplicates.filter("kept")).isEmpty():
        repeated_rows = docs.join(
            repeated_ids.select(join_key), identifier, "semi"
        ).select(F.struct("*").alias("row"))
        deduped_df = first_per_key(
            repeated_rows, [f"row.`{identifier}`"], [F.col("row").cast("string")]
        )
        result_df = result_df.unionByName(deduped_df.select("row.*"))
    return result_df.select(*(f"`{name}`" for name in docs.columns))


def _find_exact_duplicates(signatures: DataFrame) -> DataFrame:
    """Return documents with the same shingle set as a document with a smaller id. `first_id` is the smallest such id."""
    digest_stats = signatures.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    shared_digests = digest_stats.filter(F.col("first_id") < F.col("last_id")).drop(
        "last_id"
    )
    matches = lookup(
        signatures.select("doc_id", "digest"),
        shared_digests,
        ["digest"],
        spread_by="doc_id",
        how="inner",
    )
    return matches.filter(F.col("doc_id") != F.col("first_id"))


def _merges(
    signatures: DataFrame,
    exact_edges: DataFrame,
    texts: DataFrame,
    resemblance: JaccardMatcher,
    block_bytes: int,
) -> Iterator[DataFrame]:
    """Yield a mapping from each merged component to its new, smaller `root` id after each verification pass."""
    if (candidates := stage(_find_candidates(signatures))).isEmpty():
        yield _find_component_roots(exact_edges)
        return
    suspects = stage(_join_candidate_texts(candidates, texts)).withColumn(
        "component_id", F.col("doc_id")
    )
    cells = stage(_build_cells(_assign_blocks(suspects, block_bytes)))
    first_cell_aggs = F.min("block").alias("block"), F.min_by("ids", "block").alias(
        "ids"
    )
    first_cells = stage(
        cells.groupBy("bucket").agg(*first_cell_aggs, F.count("*").alias("blocks"))
    )
    roots = _find_component_roots(
        _verify(
            _build_first_block_tiles(cells, first_cells), suspects, resemblance
        ).union(exact_edges)
    )
    yield roots

    if (
        large_buckets := first_cells.filter(F.col("blocks") > 2).select("bucket")
    ).isEmpty():
        return
    suspects = _relabel_components(suspects, roots)
    members = suspects.withColumn("bucket", F.explode("buckets")).drop(
        "buckets", "text"
    )
    unresolved_df = _filter_unresolved_buckets(
        members.join(large_buckets, "bucket", "semi")
    )
    if not unresolved_df.filter(
        F.col("bucket_weight") > _HOT_BUCKET_BLOCKS * block_bytes
    ).isEmpty():
        prunable_df = stage(
            _find_prunable_members(unresolved_df, suspects, resemblance)
        )
        unresolved_df = _filter_unresolved_buckets(
            unresolved_df.drop("bucket_weight").join(
                prunable_df, ["bucket", "doc_id"], "anti"
            )
        )
    if not unresolved_df.isEmpty():
        cells = stage(
            _build_cells(
                _assign_blocks(_group_by_candidate(unresolved_df), block_bytes)
            )
        )
        yield _find_component_roots(
            _verify(_build_cross_component_tiles(cells), suspects, resemblance)
        )


def _find_candidates(signatures: DataFrame) -> DataFrame:
    """Return documents with LSH collisions, their shared `buckets` and the smallest id in those buckets (`leader`)."""
    members = signatures.select("doc_id", F.explode("keys").alias("bucket"))
    bucket_stats = members.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), F.max("doc_id").alias("last_id")
    )
    shared_buckets = broadcast_if_small(
        bucket_stats.filter(F.col("leader") < F.col("last_id")).drop("last_id")
    )
    by_doc = members.join(shared_buckets, "bucket").groupBy("doc_id")
    return by_doc.agg(
        F.min("leader").alias("leader"), F.collect_set("bucket").alias("buckets")
    )


def _join_candidate_texts(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one row per candidate and distinct `text`, with its size in bytes plus row overhead as `weight`."""
    candidate_texts = texts.join(
        broadcast_if_small(candidates.select("doc_id")), "doc_id", "semi"
    )
    deduped_df = first_per_key(candidate_texts, ["doc_id", "text"], ["doc_id"]).join(
        candidates, "doc_id"
    )
    return deduped_df.withColumn("weight", F.octet_length("text") + _BYTES_PER_ROW)


def _find_component_roots(edges: DataFrame) -> DataFrame:
    return broadcast_if_small(
        find_connected_components(edges, "one", "other").withColumnRenamed(
            "node", "component_id"
        )
    )


def _relabel_components(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined_df = df.join(roots, "component_id", "left")
    return joined_df.withColumn(
        "component_id", F.coalesce("root", "component_id")
    ).select(df.columns)


def _assign_blocks(suspects: DataFrame, block_bytes: int) -> DataFrame:
    """Sort by leader and component, and start a new `block` for every `block_bytes` of cumulative weight."""
    projected_df = suspects.select(
        "doc_id", "leader", "component_id", "buckets", "weight"
    )
    sliced_df = split_into_sorted_slices(
        projected_df, ["leader", "component_id", "doc_id"]
    )
    slice_weights = dict(sliced_df.groupBy("slice").agg(F.sum("weight")).collect())
    slice_offsets = accumulate(
        (slice_weights.get(index, 0) for index in range(max(slice_weights, default=0))),
        initial=0,
    )
    offset_in_slice = F.sum("weight").over(
        Window.partitionBy("slice").orderBy("slice_position")
    ) - F.col("weight")
    slice_offset = F.expr(
        f"array({', '.join(f'{slice_offset}L' for slice_offset in slice_offsets)})[slice]"
    )
    block = F.call_function("div", slice_offset + offset_in_slice, F.lit(block_bytes))
    return sliced_df.select("doc_id", "component_id", "buckets", block.alias("block"))


def _build_cells(block_assignments: DataFrame) -> DataFrame:
    """Collect `ids` per (bucket, block) cell. `only_component` is set when they all belong to one component."""
    members = block_assignments.select(
        "doc_id", "component_id", "block", F.explode("buckets").alias("bucket")
    )
    only_component = F.when(
        F.min("component_id") == F.max("component_id"), F.min("component_id")
    )
    return members.groupBy("bucket", "block").agg(
        F.collect_list("doc_id").alias("ids"), only_component.alias("only_component")
    )


def _build_first_block_tiles(cells: DataFrame, first_cells: DataFrame) -> DataFrame:
    """Pair each cell with the first cell in its bucket. This fully covers buckets spanning one or two blocks."""
    return _build_tiles(
        first_cells,
        cells,
        (F.col("one.block") < F.col("other.block")) | (F.col("one.blocks") == 1),
    )


def _build_cross_component_tiles(cells: DataFrame) -> DataFrame:
    """Pair a bucket's cells, skipping same-component pairs. Its most frequent component is never self-joined."""
    main_components = stage(
        cells.groupBy("bucket").agg(
            F.mode("only_component", deterministic=True).alias("main")
        )
    )
    flagged_cells = cells.join(main_components, "bucket").withColumn(
        "is_main", fill_null(F.col("only_component") == F.col("main"), False)
    )
    is_cross_component = fill_null(
        F.col("one.only_component") != F.col("other.only_component"), True
    )
    is_canonical_pair = (F.col("one.block") <= F.col("other.block")) | F.col(
        "other.is_main"
    )
    return _build_tiles(
        flagged_cells.filter(~F.col("is_main")),
        flagged_cells,
        is_cross_component & is_canonical_pair,
    )


def _build_tiles(left: DataFrame, right: DataFrame, needed: Column) -> DataFrame:
    """Return one row per tile and document. A tile is the block pair of two same-bucket cells satisfying `needed`."""
    pairs = left.alias("one").join(
        right.alias("other"), (F.col("one.bucket") == F.col("other.bucket")) & needed
    )
    block_cols = "one.block", "other.block"
    tile = F.struct(
        F.least(*block_cols).alias("first"), F.greatest(*block_cols).alias("second")
    ).alias("tile")
    ids = F.array_distinct(F.flatten(F.collect_list(F.concat("one.ids", "other.ids"))))
    return (
        pairs.groupBy(tile)
        .agg(ids.alias("ids"))
        .select("tile", F.explode("ids").alias("doc_id"))
    )


def _filter_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Keep members of buckets that contain multiple components, and add `bucket_weight`."""
    members = stage(members)
    is_unresolved = F.min("component_id") < F.max("component_id")
    bucket_weights = members.groupBy("bucket").agg(
        F.when(is_unresolved, F.sum("weight")).alias("bucket_weight")
    )
    return members.join(broadcast_if_small(bucket_weights.dropna()), "bucket")


def _find_prunable_members(
    members: DataFrame, suspects: DataFrame, resemblance: JaccardMatcher
) -> DataFrame:
    """Return the `bucket` and `doc_id` of members that cannot match any other component in their bucket.

    A shingle exclusive to a text's component counts toward every cross-component union but no intersection. The
    Jaccard upper bound assumes the member with the fewest exclusive shingles has all of the text's shared shingles.
    This prunes templated pages, which fill a bucket without being duplicates.
    """
    hashes = apply_text_udf(
        suspects.sparkSession, resemblance.shingle_hashes, "array<bigint>", "text"
    ).alias("hashes")
    texts = suspects.join(members.select("doc_id").distinct(), "doc_id")
    shingle_sets = stage(
        texts.select(
            "doc_id",
            "component_id",
            F.monotonically_increasing_id().alias("row"),
            hashes,
        )
    )
    shingles = shingle_sets.withColumn(
        "size", F.size("hashes").cast("long")
    ).withColumn("shingle", F.explode("hashes"))
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("component_id") < F.max("component_id")).alias("is_common")
    )
    shared_by_text = shingles.join(
        broadcast_if_small(shingle_flags.filter("is_common")), "shingle"
    ).groupBy("doc_id", "row", "size")

    num_exclusive = F.col("size") - F.col("count")
    margin = 100 * F.col("count") - resemblance.percent * F.col("size")
    doc_stats = (
        shared_by_text.count()
        .groupBy("doc_id")
        .agg(F.min(num_exclusive).alias("own"), F.max(margin).alias("margin"))
    )
    member_stats = members.join(stage(doc_stats), "doc_id")
    bounds = member_stats.join(
        stage(member_stats.groupBy("bucket").agg(F.min("own").alias("fewest"))),
        "bucket",
    )
    return bounds.filter(
        F.col("margin") < resemblance.percent * F.col("fewest")
    ).select("bucket", "doc_id")


def _group_by_candidate(members: DataFrame) -> DataFrame:
    """Collect each candidate's remaining buckets. Use the minimum leader per component so it fills whole blocks."""
    aggs = (
        F.min("leader").alias("leader"),
        F.max("weight").alias("weight"),
        F.collect_set("bucket").alias("buckets"),
    )
    candidates = stage(members.groupBy("doc_id", "component_id").agg(*aggs))
    leaders = candidates.groupBy("component_id").agg(F.min("leader").alias("leader"))
    return lookup(
        candidates.drop("leader"), leaders, ["component_id"], spread_by="doc_id"
    )


def _verify(
    tiles: DataFrame, suspects: DataFrame, resemblance: JaccardMatcher
) -> DataFrame:
    """Compare the full texts in each tile and return the verified edges between components."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("component_id").combine_chunks()
        texts = TextBlock.of(tile["text"].chunk(0))
        buckets = tile["buckets"].chunk(0)
        edges = np.array(
            list(resemblance.links(texts, buckets, tile["component_id"].to_numpy())),
            np.int64,
        )
        return pa.table(list(edges.reshape(-1, 2).T), ["one", "other"])

    tile_docs = tiles.join(
        suspects.select("doc_id", "component_id", "buckets", "text"), "doc_id"
    )
    return tile_docs.groupBy("tile").applyInArrow(
        verify_tile, "one bigint, other bigint"
    )
