from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from firstlight.llm import minhash, queries, sql
from firstlight.llm.bottom_k import BottomK
from firstlight.llm.minhash import group_near_duplicates, deduplicate_by_group
from tests.helpers import get_query_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    documents,
    replace_random_words,
    find_connected_components,
    generate_text,
    fetch_sql_multiset,
    split_words,
)

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def shingles(text) -> set:
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    }


def brute_force_deduplicate(rows) -> Counter:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    pairs = combinations([doc_id for doc_id in shingle_sets if shingle_sets[doc_id]], 2)
    overlaps = ((a, b, len(shingle_sets[a] & shingle_sets[b])) for a, b in pairs)
    edges = [
        (a, b)
        for a, b, n in overlaps
        if 4 * n >= 3 * (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
    ]
    component_ids = find_connected_components(list(shingle_sets), edges)
    return Counter(
        (n, len(shingle_sets[n]), component_ids[n], component_ids[n] == n)
        for n in shingle_sets
    )


def generate_borderline_texts() -> list[str]:
    """Generate groups near the similarity threshold, with shared boilerplate and chained matches."""
    boilerplate = generate_text(90, 1)
    words = generate_text(900, 2).split()
    return [
        *(
            replace_random_words(generate_text(n, n), n // 40 + k % 3, k)
            for n in (40, 150, 600)
            for k in range(14)
        ),
        *(f"{boilerplate} {generate_text(n, 100 + n)}" for n in range(6, 50, 2)),
        *(" ".join(words[start : start + 200]) for start in range(0, 700, 25)),
        *(" ".join(words[::-1][:size]) for size in (34, 44, 58, 59)),
    ]


@pytest.mark.parametrize("shape", [{}, {"block_rows": 8, "partners": 2}])
def test_borderline_groups_match_brute_force(spark, shape):
    rows = list(enumerate(generate_borderline_texts()))
    assert collect_multiset(
        group_near_duplicates(documents(spark, rows), **shape), *RESULT_COLUMNS
    ) == brute_force_deduplicate(rows)


def test_edge_case_texts_match_brute_force_without_broadcast_joins(
    spark, nothing_fits_broadcast
):
    long_text = generate_text(300_000, 1)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "A  b\nC",
        "a b c",
        "a b",
        "É x",
        "é x",
        "la " * 9,
        "la " * 5,
    ]
    rows = list(
        enumerate(
            [*texts, long_text, replace_random_words(long_text, 2000, 2)], start=-3
        )
    )
    assert collect_multiset(
        group_near_duplicates(documents(spark, rows)), *RESULT_COLUMNS
    ) == brute_force_deduplicate(rows)


def test_dense_group_verifies_linear_number_of_pairs(spark, monkeypatch):
    pair_counts, original_merge = [], minhash._merged

    def merge_spy(groups, pairs, *args):
        pair_counts.append(pairs.count())
        return original_merge(groups, pairs, *args)

    monkeypatch.setattr(minhash, "_merged", merge_spy)
    rows = [
        (n, replace_random_words(generate_text(300, 1), n % 3, n)) for n in range(1500)
    ]
    assert collect_multiset(
        group_near_duplicates(documents(spark, rows)), "component_id"
    ) == {(0,): len(rows)}
    assert sum(pair_counts) < 3 * len(rows)


def test_keeps_one_row_per_group_with_duplicate_rows_and_null_ids(spark):
    text = generate_text(100, 1)
    other_text = generate_text(100, 2)
    expected_rows = [(1, text), (1, other_text), (None, "no id"), (5, None)]
    rows = [*expected_rows, (1, text), (None, replace_random_words(text, 1, 3))]
    docs = documents(spark, rows)
    deduplicated = deduplicate_by_group(docs, group_near_duplicates(docs))
    assert deduplicated.columns == docs.columns
    assert "cast(key" not in get_query_plan(deduplicated)
    assert collect_multiset(deduplicated, "doc_id", "text") == Counter(expected_rows)


def test_empty_input(spark):
    assert not collect_multiset(group_near_duplicates(documents(spark, [])))


def test_sketch_filter_accepts_pairs_at_threshold_and_rejects_dissimilar_pairs():
    bottom_k, first_index = BottomK(), np.array([0])
    for seed in range(300):
        words = [f"s{seed}w{n}" for n in range(2500)]
        # Each text has 1,400 shingles. The first shares 1,200 with the second, 400 with the third.
        texts = [" ".join(words[start : start + 1404]) for start in (0, 200, 1000)]
        result = bottom_k.sketch(pa.array(texts))
        sketches = np.asarray(result["sketch"])
        sizes = np.asarray(result["n_shingles"])
        is_candidate, estimates = bottom_k.may_be_similar(
            sketches, sizes, first_index, first_index + [1, 2]
        )
        assert is_candidate.tolist() == [[True, False]]
        assert estimates[0, 0] == pytest.approx(0.75, abs=0.15)


def test_minhash_dedup_matches_reference_sql(spark, sample_dir):
    expected = fetch_sql_multiset(sql.NEAR_DUPLICATE_GROUPS, sample_dir)
    assert collect_multiset(queries.minhash_dedup(spark, sample_dir)) == expected
