"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory of the corpus tables. All
but the last preserve the columns of `docs`, including any beyond doc_id, text and source. Every
stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from firstlight.llm import minhash, mixing, packing, substrings, toxicity
from firstlight.llm.queries import PACKING_VOCABULARY, SOURCE_WEIGHTS, fit_toxicity
from firstlight.llm.tables import read_table
from firstlight.llm.tokenizer import tokenizer_path
from firstlight.plans.shaping import stage
from firstlight.plans.workspace import workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model fit on the corpus labels. Null text is scored as empty."""
    return docs.filter(fit_toxicity(spark, sf_dir).score() < toxicity.THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row (lowest ID) per near-duplicate group. Documents with no words are all kept."""
    return minhash.deduplicate_by_group(docs, minhash.group_near_duplicates(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that also occur in a document with a lower ID, and drop documents left empty.

    Updates `n_chars` if present. Texts without duplicate spans, including nulls, are unchanged.
    """
    return substrings.remove_spans(docs, substrings.find_duplicate_spans(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times, in shuffled order, to match the source weights.

    Repeated documents keep their `doc_id`, and a null source is weighted like any other.
    """
    plan = mixing.plan_mix(
        docs, mixing.round_robin_weights(SOURCE_WEIGHTS), mixing.line_quality()
    )
    return mixing.apply_mix(docs, plan)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicate and empty ones, into sequences with boundary records."""
    return packing.pack_sequences(docs, tokenizer_path(PACKING_VOCABULARY))


STAGES = [
    ("toxicity", drop_toxic),
    ("minhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing the output of each stage."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_steps, final_step = (step for _, step in STAGES)
    with workspace(spark) as scratch:
        for step in upstream_steps:
            docs = scratch.stage(step(spark, docs, sf_dir))
        return stage(final_step(spark, docs, sf_dir))
