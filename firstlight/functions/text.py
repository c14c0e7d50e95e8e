"""Text tokenization, matching and highlighting.

A token is a single Han character, or a maximal run of other letters and decimal digits.
Tokens are compared in lowercase, without Unicode normalization.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    concat,
    lit,
    lower,
    regexp_extract_all,
    sha2,
    sort_array,
    split,
    transform,
    unhex,
    when,
)

TOKEN_PATTERN = r"\p{IsHan}|[\p{L}\p{Nd}&&[^\p{IsHan}]]++"
SEPARATOR_PATTERN = r"[^\p{L}\p{Nd}\p{IsHan}]++"


def null_if_empty(text: Column) -> Column:
    """Return `text`, or null if it is empty."""
    return when(text != "", text)


def fingerprint(text: Column | str) -> Column:
    """Return a 32-byte SHA-256 digest, for matching equal texts without shuffling the text."""
    return unhex(sha2(text, 256))


def tokens(text: Column | str) -> Column:
    """Return the lowercased tokens of `text` in order, including duplicates.

    The text is tokenized before lowercasing, because the lowercase form of a letter such as U+0130
    contains a combining mark, which would split the word in two.
    """
    words = array_join(regexp_extract_all(text, lit(TOKEN_PATTERN), 0), " ")
    return array_remove(split(lower(words), " "), "")


def terms(text: Column | str) -> Column:
    """Return the sorted, distinct tokens of `text`, so that equivalent queries compare equal."""
    return sort_array(array_distinct(tokens(text)))


def matching_tokens(text: Column | str, query_terms: Column) -> Column:
    """Return the tokens of `text` that are in `query_terms`, including duplicates."""
    return F.filter(tokens(text), lambda token: array_contains(query_terms, token))


def highlight(
    text: Column | str,
    query_terms: Column,
    pre_tag: str = "<em>",
    post_tag: str = "</em>",
) -> Column:
    """Wrap each token that matches `query_terms` in tags, leaving the rest of `text` unchanged."""

    def highlight_segment(segment: Column) -> Column:
        wrapped = concat(lit(pre_tag), segment, lit(post_tag))
        return when(array_contains(query_terms, lower(segment)), wrapped).otherwise(
            segment
        )

    segments = regexp_extract_all(text, lit(f"{TOKEN_PATTERN}|{SEPARATOR_PATTERN}"), 0)
    return array_join(transform(segments, highlight_segment), "")
