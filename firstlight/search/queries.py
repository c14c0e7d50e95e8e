"""Search queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from firstlight.search import saved, single
from firstlight.sources.datasets import read_table, repartition_small_scan

SAMPLE_TEXT = "red red00"
SAMPLE_ACTOR = "Ilvoq Darreth"


def search_query(
    spark: SparkSession,
    data_dir: str,
    text: str | None = SAMPLE_TEXT,
    actor: str | None = SAMPLE_ACTOR,
    sort_field: str = "score",
    page_from: int = 0,
    page_size: int = single.DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Match title terms, filter by actor, sort and return one page of highlighted results."""
    return single.search(
        _read_films(spark, data_dir), text, actor, sort_field, page_from, page_size
    )


def search_match(
    spark: SparkSession, data_dir: str, text: str = "Red harbor 红海"
) -> DataFrame:
    """Return all films whose title contains any term in `text`."""
    return single.count_term_matches(_read_films(spark, data_dir), text)


def search_bool(
    spark: SparkSession,
    data_dir: str,
    text: str = SAMPLE_TEXT,
    actor: str = SAMPLE_ACTOR,
) -> DataFrame:
    """Return all films that match `text` and feature `actor`, without sorting or pagination."""
    return single.hits(_read_films(spark, data_dir), text, actor).select(
        "film_id", "title", "score"
    )


def search_page(
    spark: SparkSession, data_dir: str, page_from: int = 40, page_size: int = 20
) -> DataFrame:
    """Return one page of the catalog ordered by score, without sorting the remaining rows."""
    page_df = single.get_page(
        _read_films(spark, data_dir), page_from=page_from, page_size=page_size
    )
    return page_df.select("hit_no", "film_id", "title", "score")


def search_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the whole catalog by score and assign page numbers."""
    return single.paginate(_read_films(spark, data_dir))


def search_highlight(
    spark: SparkSession, data_dir: str, text: str = "RED café 红 x++"
) -> DataFrame:
    """Return every title that matches `text`, with the matched terms highlighted."""
    return single.highlight_matches(_read_films(spark, data_dir), text)


def search_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all films for each actor that a saved search filters on."""
    return saved.find_films_by_actor(
        _read_films(spark, data_dir), _read_searches(spark, data_dir)
    )


def search_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested page of results for each saved search."""
    return saved.get_result_pages(
        _read_films(spark, data_dir), _read_searches(spark, data_dir)
    )


def search_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent actors among each saved search's matches."""
    films_df = repartition_small_scan(_read_films(spark, data_dir), "film_id")
    return saved.compute_actor_facets(films_df, _read_searches(spark, data_dir))


def search_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most relevant titles for each saved search."""
    films_df = repartition_small_scan(_read_films(spark, data_dir), "film_id")
    return saved.rank_by_bm25(films_df, _read_searches(spark, data_dir))


def _read_films(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "films")


def _read_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_requests")
