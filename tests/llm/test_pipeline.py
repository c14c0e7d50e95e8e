from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import char_length, inline

import corpus_pipeline
from firstlight.plans.shaping import stage
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    documents,
    replace_random_words,
    generate_text,
)


def collect_outputs(spark, docs, data_dir) -> dict:
    outputs = {}
    for name, transform in corpus_pipeline.STAGES:
        docs = outputs[name] = stage(transform(spark, docs, data_dir))
    return outputs


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    passage = generate_text(60, 1)
    original = generate_text(300, 2)
    clean_rows = [
        (100 + n, generate_text(80, 100 + n), "abc"[n % 3]) for n in range(30)
    ]
    edge_case_rows = [
        (None, "no id", None),
        (9, generate_text(100_000, 9)),
        *enumerate(EDGE_CASE_TEXTS, start=10),
    ]
    injected_rows = [
        # Synthetic toxic text to exercise the toxicity filter.
        (1, "You worthless idiot, you pathetic stupid moron, you clown and loser."),
        *[(2, original)] * 2,
        (3, replace_random_words(original, 2, 3)),
        (4, f"{generate_text(100, 4)} {passage}"),
        (5, f"{passage}\n{generate_text(100, 5)}"),
    ]
    docs = documents(spark, clean_rows + edge_case_rows + injected_rows).withColumn(
        "n_chars", char_length("text")
    )
    outputs = collect_outputs(spark, docs, sample_dir)
    assert all(result.dtypes == docs.dtypes for result in list(outputs.values())[:-1])

    texts = {
        name: collect_multiset(outputs[name], "doc_id", "text")
        for name in list(outputs)[:-1]
    }
    assert (
        list(collect_multiset(docs, "doc_id", "text") - texts["toxicity"])
        == injected_rows[:1]
    )
    assert texts["toxicity"] - texts["minhash_near_dedup"] == Counter(
        injected_rows[2:4]
    )
    assert (
        list(texts["minhash_near_dedup"] - texts["substring_dedup"])
        == injected_rows[-1:]
    )
    assert list(texts["substring_dedup"] - texts["minhash_near_dedup"]) == [
        (5, generate_text(100, 5))
    ]
    assert outputs["substring_dedup"].filter("n_chars != char_length(text)").isEmpty()
    assert set(texts["mixing"]) <= set(texts["substring_dedup"])
    assert max(texts["mixing"].values()) == 3
    doc_starts = outputs["packing"].select(inline("boundaries")).filter("start = 0")
    assert collect_multiset(doc_starts, "doc_id") == collect_multiset(
        outputs["mixing"], "doc_id"
    )


def test_empty_input(spark, sample_dir):
    outputs = collect_outputs(spark, documents(spark, []), sample_dir)
    assert all(result.isEmpty() for result in outputs.values())


def test_end_to_end_packs_full_sequences_and_filters_toxic_documents(spark, sample_dir):
    sequences = corpus_pipeline.run(spark, sample_dir)
    assert sequences.filter("n_tokens < 4096").count() <= 1 < sequences.count()
    packed_ids = {
        doc_id
        for (doc_id,) in collect_multiset(
            sequences.select(inline("boundaries")), "doc_id"
        )
    }
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    toxic_ids = {row["doc_id"] for row in labels if row["toxic"]}
    assert len(packed_ids & toxic_ids) / len(toxic_ids) == pytest.approx(0, abs=0.1)
