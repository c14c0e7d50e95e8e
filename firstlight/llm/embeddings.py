"""Near-duplicate detection for embeddings using random-hyperplane LSH (Charikar, 2002).

Each table hashes a vector to the signs of its dot products with a few random directions. Vectors
that share a bucket in any table are compared by exact cosine similarity, in tiles. A tile emits
only per-vector link counts and a spanning forest, so even a dense cluster of duplicates produces
about one row per vector. A connected components step then merges the forests.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, posexplode, size

from firstlight.llm.clusters import group_exact_duplicates, with_component_ids
from firstlight.llm.tiles import Tile, compare_in_tiles
from firstlight.operators.graph import connected_components
from firstlight.plans.shaping import stage
from firstlight.plans.workspace import Workspace, workspace

MIN_COSINE = 0.9
MISS_RATE = 1e-5
BUCKET_ROWS = 256
MIN_BITS = 6
BLOCK_ROWS = 1024
# Each table shuffles all vectors once, so this bounds peak disk usage.
TABLES_PER_PASS = 12

HASHED_VECTOR_SCHEMA = (
    "vec_id BIGINT, embedding ARRAY<{}>, digest BINARY, buckets ARRAY<BIGINT>"
)
LINK_RESULT_SCHEMA = "node BIGINT, root BIGINT, n_links BIGINT"


@dataclass(frozen=True)
class SignTables:
    """LSH tables with `bits` random hyperplanes each."""

    tables: int
    bits: int
    seed: int = 0

    @classmethod
    def sized_for(
        cls, n_vectors: int, min_cosine: float, miss_rate: float
    ) -> "SignTables":
        """Choose enough bits to keep buckets small and enough tables to stay within `miss_rate`."""
        bits = max(MIN_BITS, (n_vectors // BUCKET_ROWS).bit_length())
        collision_prob = min(
            (1 - math.acos(min_cosine) / math.pi) ** bits, 1 - miss_rate
        )
        return cls(math.ceil(math.log(miss_rate) / math.log1p(-collision_prob)), bits)

    def hyperplanes(self, dimensions: int) -> np.ndarray:
        return np.random.default_rng(self.seed).normal(
            size=(dimensions, self.tables * self.bits)
        )

    def buckets(self, vector: np.ndarray, hyperplanes: np.ndarray) -> np.ndarray:
        signs = (vector @ hyperplanes > 0).reshape(self.tables, self.bits)
        return signs @ (1 << np.arange(self.bits))


def group_similar_vectors(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    miss_rate: float = MISS_RATE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Link (vec_id, embedding) rows whose float64 cosine similarity is at least `min_cosine`.

    Returns one row per input row: `vec_id`, `n_links` (the number of directly linked rows),
    `component_id` (the smallest id in the connected component) and `kept` (whether that is the
    row's own id). There are no false positives. A pair exactly at the threshold is missed with
    probability `miss_rate`, and more similar pairs far less often.

    A vector that is null, empty or zero, or has a null or non-finite element, is never linked.
    Vectors of different lengths are not linked to each other, while duplicate rows are. A row with
    a null id is linked like any other, but is kept only if every id in its component is null.
    """
    is_float32 = vectors.schema["embedding"].dataType.simpleString() == "array<float>"
    dtype = "FLOAT" if is_float32 else "DOUBLE"
    embedding = col("embedding").cast(f"ARRAY<{dtype}>")
    tables = SignTables.sized_for(vectors.count(), min_cosine, miss_rate)

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_hash_vectors(batch, tables) for batch in batches)

    with workspace(vectors.sparkSession) as ws:
        rows = vectors.select(col("vec_id").cast("long"), embedding)
        rows = ws.stage(
            rows.mapInArrow(hash_batches, HASHED_VECTOR_SCHEMA.format(dtype))
        )
        unique_vectors = ws.stage(
            group_exact_duplicates(rows, "vec_id", ["embedding", "buckets"])
        )
        pass_results = (
            ws.stage(
                _search_buckets(unique_vectors, first_table, min_cosine, block_rows, ws)
            )
            for first_table in range(0, tables.tables, TABLES_PER_PASS)
        )
        edges = reduce(DataFrame.union, pass_results)

        components = connected_components(edges.select("node", "root").toDF("a", "b"))
        degrees = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        clustered = with_component_ids(unique_vectors, components, ws).join(
            degrees, "node", "left"
        )
        n_links = coalesce("n_links", lit(0)) + col("n_copies") - 1
        per_digest = clustered.select(
            "digest", "component_id", n_links.alias("n_links")
        )

        component_id = coalesce("component_id", "vec_id")
        result = rows.join(per_digest, "digest", "left").select(
            "vec_id",
            coalesce("n_links", lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("vec_id")).alias("kept"),
        )
        return stage(result)


def _search_buckets(
    unique_vectors: DataFrame,
    first_table: int,
    min_cosine: float,
    block_rows: int,
    ws: Workspace,
) -> DataFrame:
    """Compare vectors that share a bucket in up to `TABLES_PER_PASS` tables from `first_table`."""
    pass_buckets = F.slice("buckets", first_table + 1, TABLES_PER_PASS)
    table_index = col("place") + first_table
    entries = unique_vectors.select(
        "*", posexplode(pass_buckets).alias("place", "signs")
    ).select(
        array(table_index, size("embedding"), "signs").alias("bucket"),
        F.slice("buckets", 1, table_index).alias("earlier_buckets"),
        "node",
        "n_copies",
        "embedding",
    )
    return compare_in_tiles(
        entries, partial(_find_links, min_cosine), LINK_RESULT_SCHEMA, block_rows, ws
    )


def _hash_vectors(batch: pa.RecordBatch, tables: SignTables) -> pa.RecordBatch:
    """Append each vector's digest and its bucket in every table, or nulls if it is invalid."""
    digests, buckets, hyperplanes = [], [], {}
    for vector in batch["embedding"].to_numpy(zero_copy_only=False):
        if vector is None or not np.isfinite(vector).all() or not vector.any():
            digests.append(None)
            buckets.append(None)
            continue
        if len(vector) not in hyperplanes:
            hyperplanes[len(vector)] = tables.hyperplanes(len(vector))
        digests.append(xxhash.xxh3_128_digest(vector.tobytes()))
        buckets.append(
            tables.buckets(_rescale_vectors(vector), hyperplanes[len(vector)])
        )
    with_digests = batch.append_column("digest", pa.array(digests, pa.binary()))
    return with_digests.append_column(
        "buckets", pa.array(buckets, pa.list_(pa.int64()))
    )


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors by a power of two, which is exact, so squares do not overflow or underflow."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=-1, keepdims=True))
    return np.ldexp(vectors.astype(np.float64), -exponents)


def _find_links(min_cosine: float, tile: Tile) -> dict:
    """Return the component root and link count, including duplicates, of a tile's linked nodes."""

    def to_matrix(column: str) -> np.ndarray:
        values = tile.rows[column].flatten().to_numpy()
        return values.reshape(len(tile.rows), len(values) // len(tile.rows))

    vectors = _rescale_vectors(to_matrix("embedding"))
    norms = np.linalg.norm(vectors, axis=1)
    dot_products = vectors[tile.left] @ vectors[tile.right].T
    cosines = dot_products / np.outer(norms[tile.left], norms[tile.right])
    is_link = cosines >= min_cosine
    i, j = np.nonzero(np.triu(is_link, 1) if tile.is_diagonal else is_link)
    src, dst = tile.left[i], tile.right[j]
    # Count each pair only in the first table where it shares a bucket.
    for earlier_buckets in to_matrix("earlier_buckets").T:
        is_new = earlier_buckets[src] != earlier_buckets[dst]
        src, dst = src[is_new], dst[is_new]

    nodes = tile.column("node")
    n_copies = tile.column("n_copies")
    n_links = np.zeros(len(nodes), np.int64)
    np.add.at(n_links, np.concatenate([src, dst]), n_copies[np.concatenate([dst, src])])
    linked = np.flatnonzero(n_links)
    roots = _find_component_roots(len(nodes), src, dst)
    return {
        "node": nodes[linked],
        "root": nodes[roots[linked]],
        "n_links": n_links[linked],
    }


def _find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's connected component, given edges `(src, dst)`."""
    roots = np.arange(n_nodes)
    while (needs_merge := roots[src] != roots[dst]).any():
        src = roots[src[needs_merge]]
        dst = roots[dst[needs_merge]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
