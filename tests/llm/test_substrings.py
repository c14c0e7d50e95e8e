import random
from collections import Counter

import pytest

from firstlight.llm import queries, sql
from firstlight.llm.substrings import (
    compute_span_removals,
    find_duplicate_spans,
    remove_spans,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    documents,
    replace_random_words,
    generate_text,
    fetch_sql_multiset,
    split_words,
)


def brute_force_deduplicate(rows, window) -> Counter:
    def enumerate_ngrams(words):
        return enumerate(zip(*(words[shift:] for shift in range(window))))

    min_doc_ids = {}
    for doc_id, text in rows:
        for _, ngram in (
            enumerate_ngrams(split_words(text)) if doc_id is not None else ()
        ):
            min_doc_ids[ngram] = min(min_doc_ids.get(ngram, doc_id), doc_id)
    results = Counter()
    for doc_id, text in rows:
        words, removed_positions = split_words(text), set()
        for start, ngram in enumerate_ngrams(words) if doc_id is not None else ():
            if min_doc_ids[ngram] < doc_id:
                removed_positions.update(range(start, start + window))
        remaining_words = tuple(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        results[doc_id, len(removed_positions), remaining_words] += 1
    return results


def deduplicated(spark, rows, window) -> Counter:
    docs_df = documents(spark, rows)
    removals = compute_span_removals(
        docs_df, find_duplicate_spans(docs_df, window)
    ).collect()
    return Counter(
        (row.row.doc_id, row.n_removed, tuple(split_words(row.kept_text)))
        for row in removals
    )


@pytest.mark.parametrize("window, vocabulary", [(2, 30), (4, 4), (9, 2)])
def test_overlapping_duplicates_match_brute_force(spark, window, vocabulary):
    rng = random.Random(window)
    rows = [(n, generate_text(rng.randrange(40), n, vocabulary)) for n in range(60)]
    assert deduplicated(spark, rows, window) == brute_force_deduplicate(rows, window)


def test_edge_cases_match_brute_force_without_broadcasts(
    spark, nothing_fits_broadcast, uncoalesced
):
    passage = generate_text(70, 1)
    long_text = generate_text(400_000, 2)
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        *(
            (
                100 + n,
                f"{generate_text(n, 100 + n)}\n{passage}\t{generate_text(5, 200 + n)}",
            )
            for n in range(40)
        ),
        (20, generate_text(49, 3)),
        (21, generate_text(49, 3)),
        (22, generate_text(50, 3)),
        (23, generate_text(50, 3)),
        (24, generate_text(50, 3).upper()),
        (25, "again " * 120),
        (26, "again " * 60),
        (27, f"{generate_text(60, 4)} {generate_text(60, 4)}"),
        (28, long_text),
        (29, replace_random_words(long_text, 30, 5)),
        *[(30, generate_text(60, 6))] * 2,
        *[(31, generate_text(60, 6))] * 2,
        (31, generate_text(80, 7)),
        (None, passage),
        (-5, generate_text(55, 8)),
        (2**62, generate_text(55, 8)),
    ]
    assert deduplicated(spark, rows, 50) == brute_force_deduplicate(rows, 50)


def test_long_duplicate_is_reported_as_single_span_with_source(spark):
    passage = generate_text(500, 1)
    docs_df = documents(spark, [(7, f"a b c {passage} d"), (9, f"e {passage} f g")])
    spans = collect_multiset(
        find_duplicate_spans(docs_df),
        "doc_id",
        "start",
        "stop",
        "source_id",
        "source_start",
    )
    assert spans == {(9, 1, 501, 7, 3): 1}


def test_remove_spans_preserves_whitespace_and_drops_emptied_rows(spark):
    passage = generate_text(50, 1)
    texts = [f" {passage}\n", f"a\tb\n\n{passage} c  d", passage, None]
    docs_df = documents(spark, enumerate(texts, start=1))
    deduplicated_df = remove_spans(docs_df, find_duplicate_spans(docs_df))
    assert deduplicated_df.columns == docs_df.columns
    assert collect_multiset(deduplicated_df, "doc_id", "text") == Counter(
        [(1, texts[0]), (2, "a\tb\n\nc  d"), (4, None)]
    )


def test_empty_input(spark):
    assert not deduplicated(spark, [], 50)


def test_substring_dedup_matches_sql(spark, sample_dir):
    expected = fetch_sql_multiset(sql.WORDS_AFTER_SUBSTRING_DEDUP, sample_dir)
    assert collect_multiset(queries.substring_dedup(spark, sample_dir)) == expected
