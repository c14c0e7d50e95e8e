"""Near-duplicate document clustering with bottom-k MinHash sketches.

1. Collapse documents with identical shingle sets into one equivalence class.
2. Build an inverted index with prefix filtering: index each class under just enough of its rarest
   sketch values that any similar class shares one. Values from boilerplate lines sort last, so
   they do not inflate the posting lists.
3. Compare each member of a posting list with the list's pivot, its most typical member. This
   connects a large group of near duplicates with one comparison per document.
4. Search posting lists that still span several groups for cross-group pairs, in tiles. Each class
   emits its top candidates; while any class has more, the search is repeated on the merged groups
   with a higher limit. No candidate is missed, and a dense group is never expanded into all pairs.

A candidate must pass the union-sketch estimate and then the exact Jaccard check on the full sets.
The tiled search also applies a lossless bitmap filter between these two checks.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    greatest,
    lit,
    log,
    max_by,
    size,
    sort_array,
    struct,
    when,
)

from firstlight.llm.bottom_k import BottomK
from firstlight.llm.clusters import group_exact_duplicates, with_component_ids
from firstlight.llm.tables import (
    DOCUMENT_KEY,
    deduplicate_rows,
    join_null_safe,
    select_keyed_texts,
)
from firstlight.llm.tiles import Tile, compare_in_tiles
from firstlight.llm.words import iter_text_chunks
from firstlight.operators.graph import connected_components
from firstlight.plans.shaping import stage
from firstlight.plans.workspace import Workspace, workspace

BLOCK_ROWS = 512
MAX_CANDIDATES = 16
SKETCH_SCHEMA = "doc_id BIGINT, text_hash BIGINT, n_shingles BIGINT, digest BINARY, sketch ARRAY<BIGINT>"
PAIR_COLUMNS = ["a", "b", "component_a", "component_b"]
CANDIDATE_PAIR_SCHEMA = (
    "a BIGINT, b BIGINT, component_a BIGINT, component_b BIGINT, has_more BOOLEAN"
)


def group_near_duplicates(
    docs: DataFrame,
    minhash: BottomK = BottomK(),
    block_rows: int = BLOCK_ROWS,
    partners: int = MAX_CANDIDATES,
) -> DataFrame:
    """Group (doc_id, text) rows into connected components of similar texts.

    Returns one row per input row with its key, `n_shingles`, `component_id` (the minimum id in its
    group) and `kept` (whether the row has that id). Words are split on ASCII whitespace, and only
    A-Z are lowercased. `block_rows` and `partners` (the initial candidate limit, at least 2)
    affect performance but not the result.

    A text shorter than the shingle size yields one shingle. Null, empty and blank texts match
    nothing. Duplicate rows get identical results. A row with a null id is matched normally, but is
    kept only if every id in its group is null.
    """

    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            keys = {key: chunk[key] for key in DOCUMENT_KEY}
            yield pa.record_batch(keys | minhash.sketch(chunk["text"]))

    texts = select_keyed_texts(docs)
    with workspace(docs.sparkSession) as ws:
        sketches = ws.stage(texts.mapInArrow(compute_sketches, SKETCH_SCHEMA))
        members = sketches.withColumn("member", struct(*DOCUMENT_KEY))
        classes = ws.stage(
            group_exact_duplicates(
                members, "doc_id", ["member", "n_shingles", "sketch"]
            )
        )
        postings = ws.stage(_build_postings(classes, minhash, ws))
        indexed = classes.join(postings.select("node").distinct(), "node", "left_semi")
        indexed = indexed.select("node", "member.*", "n_shingles", "sketch")
        candidates = ws.stage(_with_texts(indexed, texts, minhash))

        groups = candidates.select("node", col("node").alias("component"))
        groups = _merged(
            groups, _build_pivot_pairs(postings, ws), candidates, minhash, ws
        )
        for attempt in count(1):
            select_candidates = partial(
                _select_top_candidates, minhash, partners**attempt
            )
            entries = _find_unresolved_postings(postings, groups, ws).join(
                candidates.drop("text"), "node"
            )
            tile_pairs = compare_in_tiles(
                entries,
                select_candidates,
                CANDIDATE_PAIR_SCHEMA,
                block_rows,
                ws,
                "is_stray",
            )
            pairs = ws.stage(
                tile_pairs.groupBy(*PAIR_COLUMNS).agg(
                    bool_or("has_more").alias("has_more")
                )
            )
            groups = _merged(groups, pairs, candidates, minhash, ws)
            if pairs.filter("has_more").isEmpty():
                break

        class_components = with_component_ids(classes, groups, ws).select(
            "digest", "component_id"
        )
        component_id = coalesce("component_id", "doc_id")
        result = sketches.join(class_components, "digest", "left").select(
            *DOCUMENT_KEY,
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("doc_id")).alias("kept"),
        )
        return stage(result)


def deduplicate_by_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the rows of `docs` marked `kept` by `group_near_duplicates`, one per document key."""
    kept_keys = groups.filter("kept").select(struct(*DOCUMENT_KEY).alias("key"))
    return deduplicate_rows(docs).join(kept_keys, "key", "left_semi").select("row.*")


def _build_postings(classes: DataFrame, minhash: BottomK, ws: Workspace) -> DataFrame:
    """Build the inverted index as (value, node, typicality) rows, using prefix filtering.

    If two sketches share at least t values, the rarest shared value is not among the t - 1 most
    frequent in either sketch. Those values are not indexed, nor are values unique to one class.
    """
    min_overlap = minhash.least_overlap(col("n_shingles")).alias("overlap")
    sketch_size = size("sketch").alias("width")
    sketch_values = classes.select(
        "node", min_overlap, sketch_size, explode("sketch").alias("value")
    )
    counts = sketch_values.groupBy("value").agg(F.count("*").alias("holders"))
    shared_values = sketch_values.join(
        ws.stage(counts.filter(col("holders") > 1)), "value"
    )
    ranked = shared_values.groupBy("node", "overlap").agg(
        sort_array(collect_list(struct("holders", "value"))).alias("rarest_first"),
        F.sum(log("holders") / col("width")).cast("float").alias("typicality"),
    )
    prefix_length = greatest(size("rarest_first") - col("overlap") + 1, lit(0))
    prefix_values = F.slice("rarest_first.value", 1, prefix_length)
    return ranked.select(explode(prefix_values).alias("value"), "node", "typicality")


def _with_texts(classes: DataFrame, texts: DataFrame, minhash: BottomK) -> DataFrame:
    """Add each class's representative `text` and its `parity` bitmap, keeping one row per class."""

    def add_parities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            yield chunk.append_column("parity", minhash.parities(chunk["text"]))

    joined = join_null_safe(texts, classes, DOCUMENT_KEY)
    deduplicated = joined.drop(*DOCUMENT_KEY).dropDuplicates(["node"])
    return deduplicated.mapInArrow(
        add_parities, f"{deduplicated.schema.toDDL()}, parity BINARY"
    )


def _build_pivot_pairs(postings: DataFrame, ws: Workspace) -> DataFrame:
    pivot = max_by("node", struct("typicality", "node")).alias("pivot")
    pivots = ws.stage(postings.groupBy("value").agg(pivot))
    pairs = postings.join(pivots, "value").filter(col("node") != col("pivot"))
    return ws.stage(
        pairs.select("pivot", "node").distinct().select("*", "*").toDF(*PAIR_COLUMNS)
    )


def _find_unresolved_postings(
    postings: DataFrame, groups: DataFrame, ws: Workspace
) -> DataFrame:
    """Return the members of posting lists that span several groups.

    `is_stray` flags members outside their list's largest group. Lists with the same largest group
    overlap heavily, so they are merged into one bucket when that reduces the number of comparisons.
    """
    members = ws.stage(
        postings.join(groups, "node").select("value", "node", "component")
    )
    list_stats = (
        members.groupBy("value", "component")
        .count()
        .groupBy("value")
        .agg(
            F.count("*").alias("n_groups"),
            F.sum("count").alias("size"),
            max_by("component", struct("count", "component")).alias("largest"),
        )
    )
    unresolved_lists = ws.stage(list_stats.filter(col("n_groups") > 1).drop("n_groups"))
    entries = members.join(unresolved_lists, "value")
    should_merge = (count_distinct("node") ** 2 <= F.sum("size")).alias("is_merged")
    merge_flags = ws.stage(entries.groupBy("largest").agg(should_merge))

    bucket = when(col("is_merged"), array("largest")).otherwise(
        array("largest", "value")
    )
    outside_largest_group = (col("component") != col("largest")).alias("is_stray")
    buckets = entries.join(merge_flags, "largest").withColumn("bucket", bucket)
    return ws.stage(
        buckets.select("bucket", "node", "component", outside_largest_group).distinct()
    )


def _select_top_candidates(minhash: BottomK, limit: int, tile: Tile) -> dict:
    """Return up to `limit` cross-group candidates per `is_stray` row, ranked by estimated similarity."""
    nodes = tile.column("node")
    components = tile.column("component")
    probe_rows = tile.left[tile.column("is_stray")[tile.left]]
    sketches = tile.column("sketch")
    sizes = tile.column("n_shingles")
    is_candidate, estimates = minhash.may_be_similar(
        sketches, sizes, probe_rows, tile.right
    )
    is_candidate &= components[probe_rows, None] != components[None, tile.right]
    i, j = np.nonzero(is_candidate)
    is_candidate[i, j] = minhash.parities_fit(
        tile.column("parity"), sizes, probe_rows[i], tile.right[j]
    )

    top_indices = np.argsort(
        np.where(is_candidate, -estimates, 1), axis=1, kind="stable"
    )[:, :limit]
    i, rank = np.nonzero(np.take_along_axis(is_candidate, top_indices, axis=1))
    left = probe_rows[i]
    right = tile.right[top_indices[i, rank]]
    is_ordered = nodes[left] < nodes[right]
    a = np.where(is_ordered, left, right)
    b = np.where(is_ordered, right, left)
    return {
        "a": nodes[a],
        "b": nodes[b],
        "component_a": components[a],
        "component_b": components[b],
        "has_more": is_candidate.sum(axis=1)[i] > limit,
    }


def _merged(
    groups: DataFrame,
    pairs: DataFrame,
    candidates: DataFrame,
    minhash: BottomK,
    ws: Workspace,
) -> DataFrame:
    """Verify candidate `pairs` and merge the groups connected by confirmed matches."""
    if pairs.isEmpty():
        return groups

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_match = [
                _is_similar_pair(minhash, a, b)
                for a, b in zip(batch["class_a"], batch["class_b"])
            ]
            candidate_edges = batch.select(
                ["component_a", "component_b"]
            ).rename_columns(["a", "b"])
            yield candidate_edges.filter(pa.array(is_match, pa.bool_()))

    for side in ("b", "a"):
        features = struct("n_shingles", "sketch", "text").alias(f"class_{side}")
        pairs = pairs.join(candidates.select(col("node").alias(side), features), side)
    edges = pairs.mapInArrow(verify_pairs, "a BIGINT, b BIGINT")
    component_mapping = connected_components(edges).toDF("component", "merged")
    joined = groups.join(component_mapping, "component", "left")
    return ws.stage(
        joined.select("node", coalesce("merged", "component").alias("component"))
    )


def _is_similar_pair(minhash: BottomK, *pair: pa.StructScalar) -> bool:
    sketches = [side["sketch"].values.to_numpy() for side in pair]
    sizes = np.array([side["n_shingles"].as_py() for side in pair])
    is_candidate, _ = minhash.may_be_similar(
        sketches, sizes, np.array([0]), np.array([1])
    )
    if not is_candidate.item():
        return False
    return minhash.are_similar(
        *(minhash.shingles(bytes(side["text"].as_buffer())) for side in pair)
    )
