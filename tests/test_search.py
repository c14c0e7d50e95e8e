import pytest
from pyspark.sql.functions import lit

from firstlight.functions.text import tokens
from firstlight.search import single
from firstlight.sources.datasets import SCHEMAS, create_small_dataframe
from tests.helpers import collect_sorted_rows

# The films and actors are synthetic test data.
CATALOG = [
    (1, "Red Harbor", 8.5, ["ann lee", "bo chen"]),
    (2, "The RED-Eye Red", 8.5, ["ann lee"]),
    (3, "Bored Games", 9.0, ["ann lee"]),
    (4, "red00 protocol", 7.0, ["ann lee"]),
    (5, "Red Road", 9.5, ["Ann Lee"]),
    (6, "Red", None, ["ann lee"]),
    (7, "Red Field", float("nan"), []),
    (8, None, 5.0, ["ann lee"]),
]


@pytest.fixture(scope="module")
def films(spark):
    rows = [
        (*film, [{"name": name} for name in actor_names])
        for *film, actor_names in CATALOG
    ]
    return create_small_dataframe(spark, rows, SCHEMAS["films"])


def ids(page_df):
    return [film_id for _, film_id in collect_sorted_rows(page_df, "hit_no", "film_id")]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("Red-kite's red_00", ["red", "kite", "s", "red", "00"]),
        ("a红海b2", ["a", "红", "海", "b2"]),
        ("café cafés", ["café", "cafe", "s"]),
        ("ЗАРЯ Ｒｅｄ x² 🎬", ["заря", "ｒｅｄ", "x"]),
        ("İz", ["i̇z"]),
        (".* (", []),
    ],
)
def test_tokenization(spark, text, expected):
    assert spark.range(1).select(tokens(lit(text))).first()[0] == expected


@pytest.mark.parametrize(
    "request_, expected",
    [
        ({"text": "red"}, [5, 1, 2, 6, 7]),
        ({"text": "harbor games"}, [3, 1]),
        ({"text": "?!"}, []),
        ({"actor": "ann lee"}, [3, 1, 2, 4, 8, 6]),
        ({"text": "red", "actor": "ann lee", "page_from": 1, "page_size": 1}, [2]),
        ({"text": "red", "sort_field": "title", "page_size": 2}, [2, 5]),
    ],
)
def test_search(films, request_, expected):
    assert ids(single.search(films, **request_)) == expected


def test_term_filter_supports_scalar_field(films):
    assert collect_sorted_rows(
        films.filter(single.has_term(films, "title", "Red")), "film_id"
    ) == [(6,)]


def test_deep_pagination_returns_same_results_with_distributed_sort(films, monkeypatch):
    monkeypatch.setattr(single, "MAX_HEAP_DEPTH", 2)
    assert ids(single.search(films, page_from=2, page_size=3)) == [1, 2, 4]


def test_highlights_preserve_case_and_punctuation(films):
    highlighted_df = single.highlight_matches(
        films.filter("film_id IN (2, 3)"), "red $1 ("
    )
    assert collect_sorted_rows(highlighted_df) == [
        (2, "The <em>RED</em>-Eye <em>Red</em>", 2)
    ]


def test_negative_page_offset_raises(films):
    with pytest.raises(ValueError):
        single.search(films, page_from=-1)
