from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import get, lit

from firstlight.llm import queries
from firstlight.llm.mixing import (
    apply_mix,
    round_robin_weights,
    line_quality,
    named_weights,
    plan_mix,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_multiset, documents, generate_text


def compute_expected_targets(sizes: dict) -> dict:
    """Allocate by round-robin weights 5, 2, 1, iteratively redistributing any excess over 3 epochs."""
    sources = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped_targets = {
        name: (5, 2, 1)[n % 3] for n, name in enumerate(sources)
    }, {}
    while True:
        size_per_weight = (sum(sizes.values()) - sum(capped_targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            name
            for name in weights
            if size_per_weight * weights[name] > 3 * sizes[name]
        ]
        if not over_cap:
            return capped_targets | {
                name: size_per_weight * weight for name, weight in weights.items()
            }
        capped_targets |= {name: 3 * sizes[name] for name in over_cap}
        weights = {
            name: weight for name, weight in weights.items() if name not in over_cap
        }


def assert_meets_targets(plan: list) -> None:
    source_sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in plan:
        source_sizes[row.source] += row["size"]
        sampled_sizes[row.source] += row["size"] * row.copies
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row["size"])
    targets = compute_expected_targets(source_sizes)
    for row in plan:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert (
            abs(sampled_sizes[row.source] - row.target)
            <= max_doc_sizes[row.source] / 2 + 1e-6
        )
        epochs = row.target // row.source_size if row.source_size else 0
        assert epochs <= row.copies <= min(epochs + 1, 3)


def test_meets_targets_with_cascading_epoch_caps_and_edge_case_rows(
    spark, nothing_fits_broadcast, uncoalesced
):
    counts = {"B": 2, "a": 16, "hot": 400, "é": 45, "～": 30, "🙂": 9, "": 60, None: 25}
    sources = [name for name, count in counts.items() for _ in range(count)]
    rows = [
        (n, generate_text(5 + n % 20, n), source) for n, source in enumerate(sources)
    ]
    rows += [*[rows[30]] * 3, (None, "no id", "a")]
    rows += [(-1, None, "wordless"), (-2, generate_text(9000, 0), "hot")]
    rows += [(-10 - n, text, "hot") for n, text in enumerate(EDGE_CASE_TEXTS)]
    docs = documents(spark, rows)
    plan = plan_mix(docs, round_robin_weights([5, 2, 1]), line_quality())
    assert plan.count() == len(rows)
    assert_meets_targets(plan.collect())

    mixed = apply_mix(docs, plan)
    expected_copies = Counter()
    for row in plan.collect():
        expected_copies[row.doc_id, row.source] += row.copies
    assert mixed.columns == docs.columns
    assert collect_multiset(mixed, "doc_id", "source") == +expected_copies


def test_sampling_is_quality_weighted_and_independent_of_partitioning(spark):
    rows = [(n, "four words in each", "web") for n in range(4000)] + [
        (-1, "left out", "spam")
    ]
    quality = get(
        lit([9.0, 1.0, None, float("nan")]), (F.abs("doc_id") % 4).cast("int")
    )
    plans = [
        collect_multiset(
            plan_mix(docs, named_weights({"web": 1}), quality, 0.05), "doc_id", "copies"
        )
        for docs in (documents(spark, rows, 2), documents(spark, rows[::-1], 7))
    ]
    assert plans[0] == plans[1]
    sampled_counts = Counter(doc_id % 4 for doc_id, copies in plans[0] if copies)
    assert sampled_counts.total() == 200 and set(sampled_counts) == {0, 1}
    assert sampled_counts[0] / 200 == pytest.approx(0.9, abs=0.06)


def test_empty_input_and_blank_documents_produce_empty_mix(spark):
    for rows in ([], [(1, None), (2, " ")]):
        docs = documents(spark, rows)
        plan = plan_mix(docs, round_robin_weights([5, 2, 1]))
        assert collect_multiset(plan, "size", "target", "copies") == Counter(
            [(0, 0.0, 0)] * len(rows)
        )
        assert apply_mix(docs, plan).isEmpty()


def test_source_mix_meets_targets(spark, sample_dir):
    plan = queries.source_mix(spark, sample_dir).collect()
    assert all(row.taken == row.copies * row["size"] for row in plan)
    assert_meets_targets(plan)
