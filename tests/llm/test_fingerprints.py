from statistics import mean, pstdev

import pytest
from pyspark.sql.functions import lit

from firstlight.llm.fingerprints import Fingerprinter
from firstlight.sources.datasets import create_small_dataframe
from tests.helpers import get_query_plan
from tests.llm.corpus import documents, generate_text


def compute_similarities(spark, pairs, fingerprinter=Fingerprinter()) -> list[float]:
    pairs_df = create_small_dataframe(spark, pairs, "a STRING, b STRING")
    similarity = fingerprinter.likeness(
        fingerprinter.fingerprint("a"), fingerprinter.fingerprint("b")
    )
    return [value for (value,) in pairs_df.select(similarity).collect()]


@pytest.mark.parametrize("bits", [1, 8])
@pytest.mark.parametrize(
    "n_shingles, shared", [(3, 2), (30, 20), (600, 400), (600, 150)]
)
def test_jaccard_estimate_is_unbiased_for_sparse_and_full_bins(
    spark, bits, n_shingles, shared
):
    def make_text(seed, start):
        return " ".join(f"s{seed}w{start + n}" for n in range(n_shingles + 4))

    pairs = [
        (make_text(seed, 0), make_text(seed, n_shingles - shared))
        for seed in range(150)
    ]
    estimates = compute_similarities(spark, pairs, Fingerprinter(bits=bits))
    assert mean(estimates) == pytest.approx(
        shared / (2 * n_shingles - shared), abs=0.02
    )
    assert pstdev(estimates) < (0.1 if bits == 1 else 0.075)


def test_similarity_of_edge_case_texts(spark):
    long_text = generate_text(200_000, 1)
    equivalent_pairs = [
        (None, ""),
        (" \n", ""),
        ("One  TWO", "one\ttwo"),
        (long_text, long_text),
    ]
    dissimilar_pairs = [
        ("", "one"),
        ("one two", "two one"),
        (long_text, generate_text(200_000, 2)),
    ]
    assert compute_similarities(spark, equivalent_pairs) == [1.0] * 4
    assert all(
        0 <= value < 0.05 for value in compute_similarities(spark, dissimilar_pairs)
    )
    extended_text = f"{long_text} {generate_text(200_000, 2)}"
    assert compute_similarities(spark, [(long_text, extended_text)]) == [
        pytest.approx(0.5, abs=0.15)
    ]
    assert compute_similarities(spark, []) == []


def test_fingerprints_are_128_bytes_and_use_no_python_udfs(spark):
    fingerprinter = Fingerprinter()
    docs = documents(spark, [(1, None), (None, "a b c d e f")])
    fingerprints = docs.select(fingerprinter.fingerprint("text").alias("fingerprint"))
    assert [len(bytes.fromhex(row.fingerprint)) for row in fingerprints.collect()] == [
        128,
        128,
    ]
    assert "Python" not in get_query_plan(fingerprints)
    null_similarity = fingerprinter.likeness("fingerprint", lit(None).cast("string"))
    assert fingerprints.select(null_similarity).first()[0] is None


def test_rejects_bin_count_that_cannot_be_bit_packed():
    with pytest.raises(ValueError):
        Fingerprinter(bins=100)
