import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from firstlight.llm import queries, sql
from firstlight.llm.embeddings import SignTables, group_similar_vectors
from firstlight.sources.datasets import create_small_dataframe
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    collect_multiset,
    find_connected_components,
    fetch_sql_multiset,
)


def collect_vector_groups(spark, rows, element_type="FLOAT", **options) -> Counter:
    vectors = create_small_dataframe(
        spark, rows, f"vec_id BIGINT, embedding ARRAY<{element_type}>"
    )
    input_df = vectors.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})
    return collect_multiset(group_similar_vectors(input_df, **options))


@pytest.mark.parametrize("block_rows", [1024, 16])
def test_clusters_near_threshold_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(1)
    centers = rng.normal(size=(30, 24))
    members = centers[[*range(30)] * 8 + [0] * 60]
    vectors = (members + rng.normal(scale=0.36, size=members.shape)).astype(np.float32)
    vectors = np.concatenate([vectors, vectors[[3] * 40], 2 * vectors[:5]])

    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(np.float64), axis=1, keepdims=True
    )
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    component_ids = find_connected_components(
        list(range(len(vectors))), zip(*np.nonzero(adjacency))
    )
    expected = Counter(
        (n, adjacency[n].sum() - 1, component_ids[n], component_ids[n] == n)
        for n in component_ids
    )
    assert (
        collect_vector_groups(spark, enumerate(vectors.tolist()), block_rows=block_rows)
        == expected
    )


def test_invalid_vectors_have_no_neighbors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    assert collect_vector_groups(spark, enumerate(invalid_vectors)) == {
        (n, 0, n, True): 1 for n in range(12)
    }


def test_handles_extreme_magnitudes_mixed_dimensions_and_null_or_duplicate_ids(
    spark, nothing_fits_broadcast
):
    huge, tiny = [1e300, 0.0], [1e-300, 0.0]
    rows = [(3, huge), (4, tiny), (4, tiny), (None, [1.0, 0.1]), (1, [1.0])]
    assert collect_vector_groups(spark, rows, "DOUBLE") == {
        (3, 3, 3, True): 1,
        (4, 3, 3, False): 2,
        (None, 3, 3, False): 1,
        (1, 0, 1, True): 1,
    }


def test_empty_input(spark):
    assert not collect_vector_groups(spark, [])


@pytest.mark.parametrize("n_vectors", [0, 10**4, 10**9])
def test_lsh_sizing_bounds_mean_bucket_size_and_false_negative_rate(n_vectors):
    lsh = SignTables.sized_for(n_vectors, 0.9, 1e-5)
    assert n_vectors / 2**lsh.bits <= 256
    assert (1 - (1 - math.acos(0.9) / math.pi) ** lsh.bits) ** lsh.tables <= 1e-5


def test_embedding_dedup_matches_reference_sql(spark, sample_dir):
    expected = fetch_sql_multiset(sql.SIMILAR_VECTOR_GROUPS, sample_dir)
    assert collect_multiset(queries.embedding_dedup(spark, sample_dir)) == expected
