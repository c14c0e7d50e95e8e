"""Mix data sources to target weights using only built-in Spark functions.

Each source gets a target word count. It contributes as many full epochs as fit, and fills the
remainder by weighted sampling without replacement (Efraimidis and Spirakis, 2006): each document
gets an exponentially distributed key divided by its quality, and documents are selected in
ascending key order until their sizes add up to the remainder. Keys are hash-based, so sampling is
deterministic.

Texts are scanned once to count words; all further planning uses narrow rows.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    asc_nulls_last,
    coalesce,
    col,
    create_map,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    nanvl,
    octet_length,
    regexp_count,
    sequence,
    shiftrightunsigned,
    split,
    struct,
    try_divide,
    try_element_at,
    xxhash64,
)

from firstlight.llm.prefix_sums import with_prefix_sums
from firstlight.llm.tables import (
    DOCUMENT_KEY,
    deduplicate_rows,
    document_key,
    join_null_safe,
)
from firstlight.llm.words import WORD_PATTERN
from firstlight.plans.shaping import stage
from firstlight.plans.workspace import Workspace, workspace

# Adds a `weight` column to a DataFrame with one row per source.
Weighting = Callable[[DataFrame, Workspace], DataFrame]

MAX_EPOCHS = 3
MIN_QUALITY = 1e-6
FULL_QUALITY_BYTES = 300


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Weighting:
    """Look up weights by source name. Unlisted and null sources get `default`."""
    map_args = (
        lit(item) for name, weight in weights.items() for item in (name, float(weight))
    )
    weight_map = create_map(*map_args).cast("map<string, double>")
    weight = coalesce(try_element_at(weight_map, col("source")), lit(default))
    return lambda sources, ws: sources.withColumn("weight", weight)


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign `weights` round-robin to sources sorted by name, nulls last."""

    def assign_weights(sources: DataFrame, ws: Workspace) -> DataFrame:
        with_ones = sources.withColumn("one", lit(1))
        ranked = with_prefix_sums(
            with_ones, [], [asc_nulls_last("source")], {"rank": "one"}, ws
        )
        weight_index = (col("rank") % len(weights)).cast("int")
        weight = get(lit([float(weight) for weight in weights]), weight_index)
        return ranked.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def line_quality(text: Column | str = "text") -> Column:
    """Return a cheap quality score from 0 to 1 that penalizes duplicate lines and very short texts."""
    lines = split(text, "\n")
    length_factor = least(octet_length(text) / FULL_QUALITY_BYTES, lit(1.0))
    return array_size(array_distinct(lines)) / array_size(lines) * length_factor


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    quality: Column | None = None,
    budget_fraction: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Compute how many `copies` of each (doc_id, text, source) row to include in the mix.

    The budget is `budget_fraction` of the total word count, split across sources by weight. Each
    `target` is capped at `max_epochs` times `source_size`, and the excess is redistributed to the
    other sources. Documents are never split, so each source ends within half a document of its
    target. `quality` is any column expression over `docs` and defaults to uniform weights.

    A null text has `size` 0, and a null source is treated as its own source. Null, NaN and
    non-positive qualities are treated as `MIN_QUALITY`. Duplicate rows and rows with null ids count
    as separate documents. Sources with no words or no weight get no copies. Empty input returns
    an empty result.
    """
    weight = lit(1.0) if quality is None else nanvl(quality.cast("double"), lit(0.0))
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 12) + 0.5
    ) / 2**52
    sample_key = -log(uniform) / greatest(weight, lit(MIN_QUALITY))

    with workspace(docs.sparkSession) as ws:
        doc_stats = docs.select(
            *document_key(),
            "source",
            word_count.alias("size"),
            sample_key.alias("draw")
        )
        doc_stats = ws.stage(doc_stats)
        sources = ws.stage(
            doc_stats.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        targets = _allocate_source_targets(
            weighting(sources, ws), budget_fraction, max_epochs, ws
        )
        order_by = ["draw", *DOCUMENT_KEY]
        cumulative = with_prefix_sums(
            doc_stats, ["source"], order_by, {"before": "size"}, ws
        )
        with_targets = join_null_safe(
            cumulative, ws.measure(targets).for_join(), ["source"]
        )

        epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
        remainder = col("target") - epochs * col("source_size")
        is_sampled = col("before") + col("size") / 2 < remainder
        copies = (epochs + is_sampled.cast("long")).alias("copies")
        size_columns = "size", "source_size", "target"
        return stage(
            with_targets.select(*DOCUMENT_KEY, "source", *size_columns, copies)
        )


def apply_mix(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Replicate the rows of `docs` by their `copies` from `plan_mix` and shuffle the result.

    Shuffling interleaves the sources and spreads out the copies of each document.
    """
    join_key = struct(*DOCUMENT_KEY, "source").alias("key")
    copy_counts = (
        plan.filter(col("copies") > 0)
        .groupBy(join_key)
        .agg(F.sum("copies").alias("copies"))
    )
    copy_number = explode(sequence(lit(1).cast("long"), "copies"))
    # Deduplicate by key first so duplicate rows do not fan out in the join.
    replicated = (
        deduplicate_rows(docs, "source")
        .join(copy_counts, "key")
        .withColumn("copy", copy_number)
    )
    with_sort_key = replicated.select(
        "row", xxhash64(lit(seed), "key", "copy").alias("place")
    )
    return (
        with_sort_key.repartition("place").sortWithinPartitions("place").select("row.*")
    )


def _allocate_source_targets(
    sources: DataFrame, budget_fraction: float, max_epochs: int, ws: Workspace
) -> DataFrame:
    """Set each target to `min(cap, scale * weight)`, choosing `scale` so they sum to the budget.

    Sources reach their caps in order of cap / weight. Assuming that only the sources before a
    given one are capped yields a lower bound on the scale; the largest such bound is exact.
    """
    weight, cap = col("weight"), col("cap")
    sources = sources.withColumn("weight", greatest(weight, lit(0.0)))
    sources = ws.stage(sources.withColumn("cap", col("source_size") * max_epochs))
    total_words, total_weight = sources.agg(F.sum("source_size"), F.sum(weight)).first()
    scale = 0.0
    if total_words and total_weight:
        sum_columns = {"caps_before": "cap", "weight_before": "weight"}
        order_by = [cap / weight, "source"]
        cumulative = with_prefix_sums(
            sources.filter(weight > 0), [], order_by, sum_columns, ws
        )
        remaining_budget = budget_fraction * total_words - col("caps_before")
        remaining_weight = total_weight - col("weight_before")
        scale = cumulative.agg(
            F.max(try_divide(remaining_budget, remaining_weight))
        ).first()[0]
    target = least(cap.cast("double"), scale * weight)
    return sources.select("source", "source_size", target.alias("target"))
