"""Batch execution of saved searches.

Titles are tokenized once and equi-joined to the searches on the token, so the cost scales with
the number of hits rather than films times searches. A common term may match a third of the
catalog, so to avoid skew no step shuffles all of a search's hits to a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_remove,
    array_union,
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    get,
    lit,
    log,
    row_number,
    size,
)

from firstlight.functions.text import terms, tokens
from firstlight.operators.ordered import rows_before, sort_into_blocks
from firstlight.operators.picks import top_per_key
from firstlight.plans.shaping import broadcast_if_small, compute_once, stage
from firstlight.search.single import (
    DEFAULT_PAGE_SIZE,
    actor_names,
    descending_sort_order,
)

# Sentinel added to every film so a search with null text matches all. Real tokens are never empty.
MATCH_ALL_TERM = ""

TOP_FACETS = 24
# BM25 parameters: term frequency saturation (k1) and document length normalization (b).
BM25_K1 = 1.2
BM25_B = 0.75
RELEVANCE_DECIMALS = 6


def find_films_by_actor(films_df: DataFrame, searches_df: DataFrame) -> DataFrame:
    """Return all films for each actor that any search filters on."""
    actors_df = broadcast_if_small(searches_df.select("actor_name").dropna().distinct())
    actor_name = explode(array_distinct("actor_list.name")).alias("actor_name")
    return films_df.select(actor_name, "film_id", "title", "score").join(
        actors_df, "actor_name", "left_semi"
    )


def get_result_pages(films_df: DataFrame, searches_df: DataFrame) -> DataFrame:
    """Return each search's requested page, at any offset, with its total hit count.

    The catalog is sorted once into blocks. Per-block hit counts identify the blocks that overlap
    each search's page, and only the hits in those blocks are ranked.
    """
    documents_df = films_df.select(
        "film_id", "score", "title", col("actor_list.name").alias("actors")
    )
    catalog_df = sort_into_blocks(documents_df, descending_sort_order(films_df))
    page_start = coalesce("page_from", lit(0)).cast("bigint")
    page_end = page_start + coalesce("page_size", lit(DEFAULT_PAGE_SIZE))
    queries_df = searches_df.filter((page_start >= 0) & (page_end > page_start)).select(
        "search_id",
        _search_terms(),
        "actor_name",
        page_start.alias("skip"),
        page_end.alias("depth"),
    )
    matches_actor = col("actor_name").isNull() | array_contains(
        "actors", col("actor_name")
    )

    hit_counts_df = (
        _join_title_matches(catalog_df, queries_df)
        .filter(matches_actor)
        .groupBy("search_id", "block")
        .count()
    )
    total_hits = F.sum("count").over(Window.partitionBy("search_id"))
    blocks_df = hit_counts_df.withColumns(
        {"before": rows_before(["search_id"], "count"), "total_hits": total_hits}
    )
    overlaps_page = "before < depth AND before + count > skip"
    page_blocks_df = stage(
        blocks_df.join(queries_df, "search_id").filter(overlaps_page)
    )

    block_ids = [
        row.block for row in page_blocks_df.select("block").distinct().collect()
    ]
    candidates_df = _join_title_matches(
        catalog_df.filter(col("block").isin(block_ids)), page_blocks_df, "block"
    )
    rank_in_block = row_number().over(
        Window.partitionBy("search_id", "block").orderBy("place")
    )
    ranked_df = candidates_df.filter(matches_actor).withColumn(
        "hit_no", col("before") + rank_in_block
    )
    return ranked_df.filter("hit_no > skip AND hit_no <= depth").select(
        "search_id", "hit_no", "film_id", "score", "total_hits"
    )


def compute_actor_facets(
    films_df: DataFrame, searches_df: DataFrame, n: int = TOP_FACETS
) -> DataFrame:
    """Return the top `n` actors by film count among each search's title matches."""
    queries_df = searches_df.select("search_id", _search_terms())
    film_actors_df = compute_once(films_df, "actors", array_distinct(actor_names()))
    hits_df = _join_title_matches(film_actors_df, queries_df.select("terms").distinct())
    actor_hits_df = hits_df.select("terms", explode("actors").alias("actor_name"))
    counts_df = actor_hits_df.groupBy("terms", "actor_name").agg(
        count("*").alias("film_count")
    )
    top_actors_df = top_per_key(
        counts_df, ["terms"], [desc("film_count"), "actor_name"], n, "term_no"
    )
    return top_actors_df.join(queries_df, "terms").select(
        "search_id", "term_no", "actor_name", "film_count"
    )


def rank_by_bm25(
    films_df: DataFrame, searches_df: DataFrame, n: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Return the top `n` title matches per search by BM25 (Robertson and Zaragoza, 2009)."""
    query_terms_df = searches_df.select(
        "search_id", explode(terms("match_text")).alias("term")
    )
    tokenized_df = compute_once(films_df, "tokens", tokens("title")).filter(
        size("tokens") > 0
    )
    titles_df = stage(
        tokenized_df.select("film_id", "tokens", size("tokens").alias("length"))
    )
    title_count, mean_length = titles_df.select(count("*"), avg("length")).first()

    postings_df = titles_df.withColumn("term", explode(array_distinct("tokens")))
    doc_freq = col("count")
    idf = log(1 + (title_count - doc_freq + 0.5) / (doc_freq + 0.5)).alias("rarity")
    term_stats_df = query_terms_df.join(postings_df.groupBy("term").count(), "term")
    term_weights_df = broadcast_if_small(term_stats_df.select("search_id", "term", idf))
    matches_df = postings_df.join(term_weights_df, "term")

    term_freq = col("length") - size(array_remove("tokens", col("term")))
    length_norm = BM25_K1 * (1 - BM25_B + BM25_B * col("length") / lit(mean_length))
    term_score = col("rarity") * (BM25_K1 + 1) * term_freq / (term_freq + length_norm)
    scored_df = matches_df.groupBy("search_id", "film_id").agg(
        F.sum(term_score).alias("relevance")
    )
    # Floating-point sums depend on summation order, so round to keep the ranking deterministic.
    order_by = [F.round("relevance", RELEVANCE_DECIMALS).desc(), "film_id"]
    top_hits_df = top_per_key(scored_df, ["search_id"], order_by, n, "hit_no")
    return top_hits_df.select(
        "search_id", col("hit_no").cast("bigint"), "film_id", "relevance"
    )


def _search_terms() -> Column:
    return coalesce(terms("match_text"), array(lit(MATCH_ALL_TERM))).alias("terms")


def _join_title_matches(
    films_df: DataFrame, queries_df: DataFrame, *extra_join_keys: str
) -> DataFrame:
    """Return one row per film and query whose `terms` share a token with the title.

    Pairs that share several tokens are deduplicated by keeping the first, which avoids a shuffle.
    """
    title_terms = array_union(
        coalesce(tokens("title"), array()), array(lit(MATCH_ALL_TERM))
    )
    postings_df = compute_once(films_df, "words", title_terms).withColumn(
        "term", explode("words")
    )
    query_terms_df = broadcast_if_small(queries_df.withColumn("term", explode("terms")))
    first_shared_term = get(array_intersect("terms", "words"), 0)
    matches_df = postings_df.join(query_terms_df, ["term", *extra_join_keys])
    return matches_df.filter((size("terms") == 1) | (col("term") == first_shared_term))
