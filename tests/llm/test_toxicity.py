"""The toxic phrases and labels in the small test corpora are synthetic."""

import numpy as np
import pytest

from firstlight.llm import queries, toxicity
from firstlight.llm.ftrl import Ftrl
from firstlight.llm.tables import read_table
from firstlight.sources.datasets import create_small_dataframe
from tests.helpers import get_query_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_multiset, documents, generate_text


def train_model(spark, texts, labels, **options):
    labels_df = create_small_dataframe(
        spark, labels, "doc_id BIGINT, toxic INT"
    ).selectExpr("*", "'' AS text")
    return toxicity.train(documents(spark, texts), labels_df, **options)


def score_texts(spark, model, texts) -> list[float]:
    scored_df = documents(spark, enumerate(texts)).select("doc_id", model.score())
    return [score for _, score in sorted(scored_df.collect())]


def test_ftrl_step_matches_published_update_rule():
    example = np.array([0, 1]), np.array([1.0, 0.1])
    weights = Ftrl(alpha=2, beta=1, l1=0.1, l2=0.5, epochs=1).fit([example], [1], 3)
    assert weights.tolist() == [
        pytest.approx((0.5 - 0.1) / ((1 + 0.5) / 2 + 0.5)),
        0,
        0,
    ]


def test_sharded_training_learns_skip_grams_with_sparse_model(spark):
    def make_text(n):
        first, second = ("you", "stink") if n % 2 else ("stink", "you")
        return f"{generate_text(10, n)} {first} gap{n} {second} {generate_text(10, -n - 9000)}"

    texts = [(n, make_text(n)) for n in range(900)]
    labels = [(n, n % 2) for n in range(900)]
    model = train_model(spark, texts, labels, shard_bytes=50_000)
    assert len(model.features) < 200
    held_out_scores = score_texts(
        spark, model, [*map(make_text, range(1000, 1100)), "“YOU, sir, Stink!”"]
    )
    assert [score >= 0.5 for score in held_out_scores] == [False, True] * 50 + [True]


def test_training_sample_is_capped_at_max_examples(spark):
    docs_df = documents(spark, [(n, "text") for n in range(100)])
    labels_df = create_small_dataframe(
        spark, [(n, 1) for n in range(50, 500)], "doc_id BIGINT, toxic INT"
    )
    assert (
        toxicity._sample_labelled_docs(docs_df, labels_df, max_examples=20).count()
        == 20
    )


@pytest.mark.parametrize(
    "labels", [[], [(0, None), (None, 1), (1, 0), (1, 0), (3, 0), (99, 1)]]
)
def test_edge_cases_and_missing_labels_score_as_non_toxic(spark, labels):
    texts = [*EDGE_CASE_TEXTS, generate_text(400_000, 1)]
    model = train_model(spark, [*enumerate(texts), (1, ""), (None, "no id")], labels)
    assert all(0 < score < 0.5 for score in score_texts(spark, model, texts))
    assert score_texts(spark, model, []) == []


def test_classifies_held_out_documents_without_shuffle(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir)
    held_out_df = scored_df.filter("held_out").join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    confusion = collect_multiset(held_out_df, "toxic", "predicted")
    assert confusion[1, 1] / (confusion[1, 1] + confusion[1, 0]) > 0.9
    assert confusion[0, 1] / (confusion[0, 1] + confusion[0, 0]) < 0.01
    assert "Exchange" not in get_query_plan(scored_df)
