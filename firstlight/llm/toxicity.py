"""A toxicity classifier: logistic regression over hashed word n-grams and skip-grams.

The labelled texts are hash-partitioned into shards of bounded size. One task per shard fits a model
with FTRL-Proximal, and the weights are averaged. L1 regularization drives nearly all weights to
zero, so the model is only a few kilobytes. Scoring is a single pass over the corpus with no shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    xxhash64,
)

from firstlight.llm.ftrl import Example, Ftrl, sigmoid
from firstlight.llm.words import (
    HASH_MULTIPLIER,
    Words,
    unflatten_bytes,
    hash_strings,
    flatten_bytes,
    mix64,
    iter_text_chunks,
)
from firstlight.plans.shaping import CONTROL_ROW_BYTES, broadcast_if_small
from firstlight.plans.workspace import workspace

# Unigrams and word pairs each hash into half of the feature space. The last feature is the intercept.
HASH_BITS = 20
N_FEATURES = 2 * 2**HASH_BITS + 1
STEM_LETTERS = 4
# Bigrams, and skip-grams that skip one word.
PAIR_DISTANCES = (1, 2)
# Most word pairs occur only once, so they are down-weighted to prevent overfitting.
PAIR_VALUE = 0.25
# A feature's value saturates at about one occurrence per this many words.
SATURATION_WORDS = 50

MAX_EXAMPLES = 30_000
SHARD_BYTES = 12 * 2**20
THRESHOLD = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model storing the nonzero weights (at most `N_FEATURES`) and their feature indices."""

    features: np.ndarray
    weights: np.ndarray

    def score(self, text_col: Column | str = "text") -> Column:
        """Return the probability that each text is toxic. Null or empty texts use only the intercept."""

        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            weights = np.zeros(N_FEATURES, np.float32)
            weights[self.features] = self.weights
            for texts in batches:
                examples = _extract_features(pa.record_batch({"text": texts}))
                logits = [weights[features] @ values for features, values in examples]
                yield pa.array(sigmoid(np.array(logits, np.float64)))

        return arrow_udf(predict, "DOUBLE")(make_valid_utf8(text_col))


def train(
    docs: DataFrame,
    labels: DataFrame,
    optimizer: Ftrl = Ftrl(),
    max_examples: int = MAX_EXAMPLES,
    shard_bytes: int = SHARD_BYTES,
) -> ToxicityModel:
    """Train a model on `docs` (doc_id, text) and `labels` (doc_id, toxic), using only text features.

    Samples at most `max_examples` labelled documents by a hash of their ids. Null labels and ids
    are ignored. A duplicate id counts as one example, which is toxic if any of its labels is. With
    no examples, the model classifies every text as non-toxic.
    """

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("doc_id")
        examples = [
            example
            for batch in shard.to_batches()
            for example in _extract_features(batch)
        ]
        weights = optimizer.fit(examples, shard["toxic"].to_pylist(), N_FEATURES)
        return pa.table(
            {"feature": np.flatnonzero(weights), "weight": weights[weights != 0]}
        )

    with workspace(docs.sparkSession) as ws:
        sample = ws.stage(_sample_labelled_docs(docs, labels, max_examples))
        total_bytes = sample.agg(F.sum(octet_length("text"))).first()[0]
        n_shards = math.ceil((total_bytes or 1) / shard_bytes)
        shards = sample.withColumn("shard", pmod(F.hash("doc_id"), lit(n_shards)))
        shard_weights = shards.groupBy("shard").applyInArrow(
            fit_shard, "feature BIGINT, weight DOUBLE"
        )
        avg_weights = shard_weights.groupBy("feature").agg(
            (F.sum("weight") / n_shards).alias("weight")
        )
        model = avg_weights.toArrow()
    return _build_model_with_intercept(
        model["feature"].to_numpy(), model["weight"].to_numpy()
    )


def _build_model_with_intercept(
    features: np.ndarray, weights: np.ndarray
) -> ToxicityModel:
    """Build the model, using a negative intercept if there were too few examples to learn one.

    An intercept of 0 would classify texts as toxic by default.
    """
    if N_FEATURES - 1 in features:
        return ToxicityModel(features, weights)
    return ToxicityModel(np.append(features, N_FEATURES - 1), np.append(weights, -1.0))


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    texts = docs.select("doc_id", "text")
    is_toxic = (col("toxic").cast("int") > 0).cast("int").alias("toxic")
    valid_labels = (
        labels.select("doc_id", is_toxic).dropna().join(texts, "doc_id", "left_semi")
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    sample = texts.join(
        broadcast_if_small(sampled_labels, max_examples * CONTROL_ROW_BYTES), "doc_id"
    )
    return sample.groupBy("doc_id", "toxic").agg(
        F.max(make_valid_utf8("text")).alias("text")
    )


def _extract_features(batch: pa.RecordBatch) -> Iterator[Example]:
    """Yield the hashed word, stem, bigram and skip-gram features of each `text`."""

    def to_feature_indices(hashes: np.ndarray) -> np.ndarray:
        return (mix64(hashes) >> np.uint64(64 - HASH_BITS)).astype(np.int32)

    for chunk in iter_text_chunks([batch]):
        word_hashes, stem_hashes, offsets = _hash_words(chunk["text"].fill_null(""))
        unigrams = to_feature_indices(word_hashes), to_feature_indices(
            stem_hashes + HASH_MULTIPLIER
        )
        pairs = {
            distance: to_feature_indices(
                (word_hashes + np.uint64(distance)) * HASH_MULTIPLIER
                + np.roll(word_hashes, -distance)
            )
            for distance in PAIR_DISTANCES
        }
        for start, stop in pairwise(offsets):
            doc_features = [indices[start:stop] for indices in unigrams]
            doc_features += [
                indices[start:stop][:-distance] + 2**HASH_BITS
                for distance, indices in pairs.items()
            ]
            features, counts = np.unique(
                np.concatenate(doc_features), return_counts=True
            )
            scaled_freq = counts * SATURATION_WORDS / (stop - start + SATURATION_WORDS)
            max_value = np.where(features < 2**HASH_BITS, 1, PAIR_VALUE)
            values = np.append(np.sqrt(np.minimum(scaled_freq, 1)) * max_value, 1)
            yield np.append(features, np.int32(N_FEATURES - 1)), values.astype(
                np.float32
            )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return word hashes, stem hashes and per-text offsets, ignoring case and punctuation."""
    data, offsets = flatten_bytes(texts)
    is_word_byte = [code > 127 or chr(code).isalnum() for code in range(256)]
    translation_table = np.where(is_word_byte, np.arange(256), ord(" ")).astype(
        np.uint8
    )
    words = Words.of(
        unflatten_bytes(translation_table[data], offsets).view(pa.string())
    )
    encoded = words.values.dictionary_encode()
    vocab = pc.replace_substring_regex(encoded.dictionary, r"[\pP\pZ\p{Cf}]", "")
    vocab = pc.utf8_lower(vocab)
    indices = encoded.indices.to_numpy()
    stems = pc.utf8_slice_codeunits(vocab, 0, STEM_LETTERS)
    return hash_strings(vocab)[indices], hash_strings(stems)[indices], words.bounds
