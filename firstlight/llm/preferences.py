"""Format pairs of chosen and rejected conversations for preference training.

The common prefix of the two conversations is rendered once, as the prompt. The remaining turns on
each side form a completion, with a loss mask that is 1 on assistant tokens.

The common prefix is found by aggregating turn digests instead of collecting whole conversations,
and very long pairs are split into parts. This handles arbitrary skew in the number of turns per pair.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    create_map,
    explode,
    flatten,
    floor,
    least,
    length,
    lit,
    md5,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from firstlight.llm.tokenizer import Encoder
from firstlight.llm.words import chunk_by_size
from firstlight.operators.ordered import number_rows
from firstlight.plans.shaping import stage

SIDES = ("chosen", "rejected")
SECTIONS = ("prompt", *SIDES)
TRAINED_ROLE = "assistant"
UNKNOWN_ROLE = "unknown"
TURNS_PER_PART = 256
EXAMPLE_SCHEMA = (
    "pair_id BIGINT, part BIGINT, prompt_turns BIGINT, status STRING,"
    " prompt STRING, prompt_ids ARRAY<INT>,"
    " chosen STRING, chosen_ids ARRAY<INT>, chosen_mask ARRAY<TINYINT>,"
    " rejected STRING, rejected_ids ARRAY<INT>, rejected_mask ARRAY<TINYINT>"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters around a turn's role and text. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"

    def render(self, turn: Column) -> Column:
        """Render a turn as two segments: the header, and the text with its end-of-turn marker."""
        header = concat(lit(self.before_role), turn["role"], lit(self.after_role))
        body = concat(turn["text"], lit(self.after_text))
        return array(
            struct(header.alias("text"), lit(False).alias("is_trained")),
            struct(
                body.alias("text"), (turn["role"] == TRAINED_ROLE).alias("is_trained")
            ),
        )


def format_preferences(
    turns: DataFrame,
    tokenizer_file: str,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Convert (pair_id, side, turn, role, text) rows into one training example per pair.

    `side` is "chosen" or "rejected". An example has `prompt_turns`, the length of the common
    prefix; the `prompt`, `chosen` and `rejected` texts; their token ids; and a loss mask for each
    completion. Headers and texts are tokenized separately, so no token crosses a mask boundary.
    `status` is "identical" if the sides never differ, "no_response" if either has no assistant turn
    after the prompt, "no_prompt" if they differ at the first turn, and otherwise "ok".

    A pair with more than `turns_per_part` turns is split into rows to concatenate in `part` order.
    Turns are deduplicated and sorted by `turn`, nulls last, with deterministic tie-breaking. A null
    text becomes empty and a null role becomes "unknown". Rows without a `pair_id` or a valid `side`
    are dropped.
    """
    valid_turns = _hash_valid_turns(turns)
    aligned = stage(_align_turns(valid_turns))
    with_sections = _assign_sections(
        aligned.join(stage(_find_common_prefixes(aligned)), "pair_id")
    )
    join_key = struct("pair_id", "turn", "digest").alias("key")
    texts = valid_turns.select(join_key, "role", "text").dropDuplicates(["key"])

    def render_section(section: str) -> Column:
        section_turns = F.filter("turns", lambda turn: turn["section"] == section)
        return flatten(
            transform(section_turns, lambda turn: template.render(turn))
        ).alias(section)

    part = floor((col("place") - 1) / turns_per_part).alias("part")
    sorted_turns = sort_array(collect_list(struct("place", "section", "role", "text")))
    rendered = (
        with_sections.join(texts, "key")
        .groupBy("pair_id", part, "prompt_turns", "status")
        .agg(sorted_turns.alias("turns"))
        .select(
            "pair_id", "part", "prompt_turns", "status", *map(render_section, SECTIONS)
        )
    )
    encoder = Encoder(turns.sparkSession, tokenizer_file)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_by_size(
                batch, np.full(len(batch), batch.nbytes // len(batch))
            ):
                yield _tokenize_chunk(chunk, encoder)

    return rendered.mapInArrow(tokenize, EXAMPLE_SCHEMA)


def _hash_valid_turns(turns: DataFrame) -> DataFrame:
    """Keep turns with a `pair_id` and a valid `side`, and add a `digest` of the role and text."""
    role = coalesce("role", lit(UNKNOWN_ROLE))
    text = coalesce("text", lit(""))
    digest = unhex(md5(concat_ws(":", length(role), role, text)))
    return turns.filter(col("pair_id").isNotNull() & col("side").isin(*SIDES)).select(
        col("pair_id").cast("long"),
        "side",
        "turn",
        role.alias("role"),
        text.alias("text"),
        digest.alias("digest"),
    )


def _align_turns(turns: DataFrame) -> DataFrame:
    """Return each pair's `chosen` and `rejected` turn, if any, at each 1-based position (`place`)."""
    order_by = [asc_nulls_last("turn"), "role", "digest"]
    numbered = number_rows(
        turns.drop("text").distinct(), ["pair_id", "side"], order_by, "place"
    )
    turn = struct("turn", "role", "digest")
    side_columns = (
        F.max(when(col("side") == side, turn)).alias(side) for side in SIDES
    )
    return numbered.groupBy("pair_id", "place").agg(*side_columns)


def _assign_sections(aligned: DataFrame) -> DataFrame:
    """Return one row per turn to render, with its `section`. Shared prompt turns appear once."""
    is_prompt = col("place") <= col("prompt_turns")
    completions = create_map(
        *(item for side in SIDES for item in (lit(side), col(side)))
    )
    sections = when(is_prompt, create_map(lit("prompt"), "chosen")).otherwise(
        completions
    )
    turns = aligned.select("*", explode(sections).alias("section", "said")).dropna(
        subset="said"
    )
    join_key = struct("pair_id", "said.turn", "said.digest").alias("key")
    return turns.select(
        join_key, "pair_id", "place", "section", "prompt_turns", "status"
    )


def _find_common_prefixes(aligned: DataFrame) -> DataFrame:
    position = col("place")
    first_mismatch = col("fork")
    last_responses = (
        F.max(when(col(side)["role"] == TRAINED_ROLE, position).otherwise(0))
        for side in SIDES
    )
    digests_match = col("chosen.digest").eqNullSafe(col("rejected.digest"))
    pairs = aligned.groupBy("pair_id").agg(
        F.min(when(~digests_match, position)).alias("fork"),
        F.max(position).alias("n_turns"),
        least(*last_responses).alias("both_respond_until"),
    )
    status = (
        when(first_mismatch.isNull(), "identical")
        .when(col("both_respond_until") < first_mismatch, "no_response")
        .when(first_mismatch == 1, "no_prompt")
        .otherwise("ok")
    )
    prompt_turns = coalesce(first_mismatch - 1, "n_turns")
    return pairs.select(
        "pair_id", prompt_turns.alias("prompt_turns"), status.alias("status")
    )


def _tokenize_chunk(chunk: pa.RecordBatch, encoder: Encoder) -> pa.RecordBatch:
    columns = {name: chunk[name] for name in chunk.schema.names if name not in SECTIONS}
    for section in SECTIONS:
        offsets = chunk[section].offsets.to_numpy()
        segment_bounds = offsets - offsets[0]
        texts, is_trained = chunk[section].flatten().flatten()
        ids, id_bounds = encoder.encode(texts)
        row_bounds = id_bounds[segment_bounds]
        columns[section] = pc.binary_join(
            pa.ListArray.from_arrays(segment_bounds, texts), ""
        )
        columns[f"{section}_ids"] = pa.ListArray.from_arrays(
            row_bounds, ids.astype(np.int32)
        )
        if section in SIDES:
            loss_mask = np.repeat(
                is_trained.cast(pa.int8()).to_numpy(), np.diff(id_bounds)
            )
            columns[f"{section}_mask"] = pa.ListArray.from_arrays(row_bounds, loss_mask)
    return pa.record_batch(columns)
