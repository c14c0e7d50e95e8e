"""DuckDB reference queries that give the expected search results in tests."""


def text_segments_sql(text_expr: str) -> str:
    """Build SQL that splits `text_expr` into tokens and individual separator characters."""
    return rf"regexp_extract_all({text_expr}, '(?s)\p{{Han}}|(?:[^\PL\p{{Han}}]|\p{{Nd}})+|.')"


def tokens_sql(text_expr: str) -> str:
    is_token = r"regexp_matches(piece, '[\pL\p{Nd}\p{Han}]')"
    return f"[lower(piece) FOR piece IN {text_segments_sql(text_expr)} IF {is_token}]"


def matches_sql(text: str) -> str:
    """Build a subquery of films matching `text`, with matched tokens (`found`) and `highlight`."""
    return f"""(
        SELECT *, [token FOR token IN tokens IF list_contains(wanted, token)] AS found,
            array_to_string([
                CASE WHEN list_contains(wanted, lower(piece))
                    THEN '<em>' || piece || '</em>' ELSE piece END
                FOR piece IN {text_segments_sql("title")}
            ], '') AS highlight
        FROM (SELECT *, {tokens_sql(f"'{text}'")} AS wanted FROM {TOKENIZED_TITLES})
        WHERE list_has_any(tokens, wanted)
    )"""


TOKENIZED_TITLES = f"""(
    SELECT *, {tokens_sql("title")} AS tokens,
        [actor.name FOR actor IN actor_list IF actor.name IS NOT NULL] AS names
    FROM films
)"""
TOKENIZED_SEARCHES = (
    f"(SELECT *, {tokens_sql('match_text')} AS wanted FROM search_requests)"
)
TITLE_HITS = f"""(
    SELECT * FROM {TOKENIZED_SEARCHES} s JOIN {TOKENIZED_TITLES} t ON match_text IS NULL OR list_has_any(tokens, wanted)
)"""
SCORE_DESC_ORDER = "CASE WHEN NOT isnan(score) THEN score END DESC NULLS LAST, film_id"
SAMPLE_HITS = f"""(
    SELECT * FROM {matches_sql("red red00")} WHERE list_contains(names, 'Ilvoq Darreth')
)"""

FIRST_PAGE = f"""
    SELECT film_id, row_number() OVER (ORDER BY {SCORE_DESC_ORDER}) AS hit_no, title, score,
        array_to_string(names, '|') AS actor_names, highlight
    FROM {SAMPLE_HITS} QUALIFY hit_no <= 20
"""

MATCH_COUNTS = f"""
    SELECT film_id, title, list_unique(found)::INT AS matched_terms, len(found)::INT AS occurrences
    FROM {matches_sql("Red harbor 红海")}
"""

FILTERED_MATCHES = f"SELECT film_id, title, score FROM {SAMPLE_HITS}"

THIRD_PAGE = f"""
    SELECT row_number() OVER (ORDER BY {SCORE_DESC_ORDER}) AS hit_no, film_id, title, score
    FROM films QUALIFY hit_no BETWEEN 41 AND 60
"""

PAGINATED = f"""
    SELECT film_id, score, row_number() OVER (ORDER BY {SCORE_DESC_ORDER}) AS hit_no,
        (hit_no + 19) // 20 AS page_no
    FROM films
"""

HIGHLIGHTS = f"""
    SELECT film_id, highlight, len(found)::INT AS marks FROM {matches_sql("RED café 红 x++")}
"""

FILMS_BY_ACTOR = f"""
    SELECT DISTINCT actor_name, film_id, title, score
    FROM search_requests JOIN {TOKENIZED_TITLES} t ON list_contains(names, actor_name)
"""

SAVED_PAGES = f"""
    SELECT search_id, row_number() OVER (PARTITION BY search_id ORDER BY {SCORE_DESC_ORDER}) AS hit_no,
        film_id, score, count(*) OVER (PARTITION BY search_id) AS total_hits
    FROM {TITLE_HITS}
    WHERE (actor_name IS NULL OR list_contains(names, actor_name)) AND coalesce(page_from, 0) >= 0
    QUALIFY hit_no - coalesce(page_from, 0) BETWEEN 1 AND coalesce(page_size, 20)
"""

ACTOR_FACETS = f"""
    SELECT search_id,
        (row_number() OVER (PARTITION BY search_id ORDER BY count(*) DESC, actor_name))::INT
            AS term_no,
        actor_name, count(*) AS film_count
    FROM (SELECT search_id, unnest(list_distinct(names)) AS actor_name FROM {TITLE_HITS})
    GROUP BY search_id, actor_name QUALIFY term_no <= 24
"""

MOST_RELEVANT = f"""
    WITH titles AS (
        SELECT film_id, tokens, len(tokens) AS length, count(*) OVER () AS title_count,
            avg(len(tokens)) OVER () AS mean_length
        FROM {TOKENIZED_TITLES} WHERE len(tokens) > 0
    ), postings AS (
        SELECT *, count(*) OVER (PARTITION BY term) AS holding FROM (
            SELECT *, count(*) AS repeats
            FROM (SELECT * EXCLUDE (tokens), unnest(tokens) AS term FROM titles) GROUP BY ALL
        )
    ), scored AS (
        SELECT search_id, film_id, sum(
            ln(1 + (title_count - holding + 0.5) / (holding + 0.5))
                * 2.2 * repeats / (repeats + 1.2 * (0.25 + 0.75 * length / mean_length))
        ) AS relevance
        FROM (SELECT search_id, unnest(list_distinct(wanted)) AS term FROM {TOKENIZED_SEARCHES})
        JOIN postings USING (term) GROUP BY search_id, film_id
    )
    SELECT search_id,
        row_number() OVER (PARTITION BY search_id ORDER BY round(relevance, 6) DESC, film_id)
            AS hit_no,
        film_id, relevance
    FROM scored QUALIFY hit_no <= 20
"""
