"""A single search over a film catalog: match, filter, sort, paginate and highlight."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    arrays_overlap,
    asc,
    ceil,
    col,
    isnan,
    lit,
    row_number,
    size,
    when,
)
from pyspark.sql.types import ArrayType, DoubleType, FloatType

from firstlight.functions.text import highlight, matching_tokens, terms, tokens
from firstlight.operators.ordered import number_rows

DEFAULT_PAGE_SIZE = 20
# Up to this depth each task keeps its top hits in a heap. Deeper pages need a distributed sort.
MAX_HEAP_DEPTH = 10_000


def matches_text(field: str, text: str) -> Column:
    """Check whether a text field shares a token with `text`."""
    return arrays_overlap(tokens(field), terms(lit(text)))


def has_term(documents_df: DataFrame, path: str, value: object) -> Column:
    """Check whether the field at `path` equals `value` or, for an array, contains it."""
    if isinstance(documents_df.select(path).schema[0].dataType, ArrayType):
        return array_contains(path, value)
    return col(path) == value


def actor_names() -> Column:
    """Return a film's non-null actor names in their original order."""
    return array_compact("actor_list.name")


def hits(
    films: DataFrame, text: str | None = None, actor: str | None = None
) -> DataFrame:
    """Filter films by `actor` (cheaper, so applied first) and `text`. `None` skips a filter."""
    if actor is not None:
        films = films.filter(has_term(films, "actor_list.name", actor))
    return films if text is None else films.filter(matches_text("title", text))


def descending_sort_order(films: DataFrame, sort_field: str = "score") -> list[Column]:
    """Order by `sort_field` descending, null and NaN last, then by ID for stable pagination."""
    value = col(sort_field)
    if isinstance(films.schema[sort_field].dataType, DoubleType | FloatType):
        value = when(~isnan(value), value)
    return [value.desc_nulls_last(), asc("film_id")]


def get_page(
    hits_df: DataFrame,
    sort_field: str = "score",
    page_from: int = 0,
    page_size: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Return `page_size` hits from offset `page_from`, each with its overall rank in `hit_no`."""
    if page_from < 0 or page_size < 0:
        raise ValueError(
            f"a page cannot start at {page_from} and hold {page_size} hits"
        )
    order_by = descending_sort_order(hits_df, sort_field)
    page_end = page_from + page_size
    if page_end <= MAX_HEAP_DEPTH:
        hit_no = row_number().over(Window.orderBy(*order_by)).cast("bigint")
        ranked_df = (
            hits_df.orderBy(*order_by).limit(page_end).withColumn("hit_no", hit_no)
        )
    else:
        ranked_df = number_rows(hits_df, [], order_by, "hit_no")
    return ranked_df.filter(col("hit_no").between(page_from + 1, page_end))


def search(
    films: DataFrame,
    text: str | None = None,
    actor: str | None = None,
    sort_field: str = "score",
    page_from: int = 0,
    page_size: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Return one page of hits formatted for display. Only that page's titles are highlighted."""
    return get_page(hits(films, text, actor), sort_field, page_from, page_size).select(
        "film_id",
        "hit_no",
        "title",
        "score",
        array_join(actor_names(), "|").alias("actor_names"),
        highlight("title", terms(lit(text or ""))).alias("highlight"),
    )


def paginate(films: DataFrame, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """Rank every film by score and assign its page number."""
    ranked_df = number_rows(
        films.select("film_id", "score"), [], descending_sort_order(films), "hit_no"
    )
    return ranked_df.withColumn("page_no", ceil(col("hit_no") / page_size))


def count_term_matches(films: DataFrame, text: str) -> DataFrame:
    """Return films matching `text`, with counts of distinct matched terms and total occurrences."""
    hits_df = hits(films, text).withColumn(
        "found", matching_tokens("title", terms(lit(text)))
    )
    return hits_df.select(
        "film_id",
        "title",
        size(array_distinct("found")).alias("matched_terms"),
        size("found").alias("occurrences"),
    )


def highlight_matches(films: DataFrame, text: str) -> DataFrame:
    """Return films matching `text`, with the full highlighted title and the highlight count."""
    query_terms = terms(lit(text))
    return hits(films, text).select(
        "film_id",
        highlight("title", query_terms).alias("highlight"),
        size(matching_tokens("title", query_terms)).alias("marks"),
    )
