"""Queries that run the corpus operators on a directory of tables and return compact summaries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
)

from firstlight.llm import (
    embeddings,
    licenses,
    minhash,
    mixing,
    packing,
    substrings,
    token_shards,
    toxicity,
)
from firstlight.llm.tables import read_table
from firstlight.llm.tokenizer import tokenizer_path
from firstlight.llm.words import WORD_PATTERN
from firstlight.sources.folders import create_scratch_folder

SHARD_VOCABULARY = "byte_bpe_50k.json"
PACKING_VOCABULARY = "word_bpe_49k.json"
SOURCE_WEIGHTS = (5, 2, 1)
FOLDS = 5


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans that also occur in earlier documents and hash the remaining words."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = substrings.compute_span_removals(
        docs, substrings.find_duplicate_spans(docs)
    )
    kept_words = regexp_extract_all(
        coalesce("kept_text", lit("")), lit(WORD_PATTERN), 0
    )
    return deduplicated.withColumn("kept_words", kept_words).select(
        "row.doc_id",
        (size("kept_words") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(array_join("kept_words", " "), 256).alias("kept_sha256"),
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's neighbor count and near-duplicate group."""
    return embeddings.group_similar_vectors(read_table(spark, data_dir, "embeddings"))


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group."""
    return minhash.group_near_duplicates(read_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards, read them back, and return token counts and checksums."""
    shard_dir = create_scratch_folder(spark, "shards")
    docs = read_table(spark, data_dir, "documents")
    token_shards.write_token_shards(docs, shard_dir, tokenizer_path(SHARD_VOCABULARY))
    return token_shards.read_token_shards(spark, shard_dir).select(
        "doc_id",
        "start",
        (length("ids") / 4).cast("long").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for license statements, returning labels as comma-separated strings."""
    findings = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    label_columns = {name: array_join(name, ",") for name in ("base_labels", "labels")}
    return findings.withColumns(label_columns)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences and return one row per document segment."""
    docs = read_table(spark, data_dir, "documents")
    return packing.explode_segments(
        packing.pack_sequences(docs, tokenizer_path(PACKING_VOCABULARY))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix the size of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    plan = mixing.plan_mix(
        docs, mixing.round_robin_weights(SOURCE_WEIGHTS), mixing.line_quality()
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the `held_out` fold (20%)."""
    score = fit_toxicity(spark, data_dir).score().alias("score")
    docs = read_table(spark, data_dir, "documents")
    scored = docs.select("doc_id", _is_held_out().alias("held_out"), score)
    return scored.withColumn(
        "predicted", (col("score") >= toxicity.THRESHOLD).cast("int")
    )


def fit_toxicity(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train on the labelled documents in `data_dir`, excluding those held out for evaluation."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return toxicity.train(read_table(spark, data_dir, "documents"), labels)


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % FOLDS == 0
