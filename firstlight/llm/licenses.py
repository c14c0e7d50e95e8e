"""License detection using ordered pattern-matching rules.

Each text is tokenized once. A keyword prefilter selects the few rules that could match, so most
texts skip regex matching entirely. Overlapping matches are then resolved: "CC BY" is suppressed by
an enclosing "CC BY-NC 4.0". The scan is a single pass over the corpus, without a shuffle.
"""

import re
import string
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firstlight.llm.license_rules import BASE_PHRASES, RULES, Rule
from firstlight.llm.tables import select_texts
from firstlight.llm.words import iter_text_chunks

SCAN_RESULT_SCHEMA = (
    "doc_id BIGINT, n_words BIGINT, n_base BIGINT, first_word BIGINT, last_word BIGINT,"
    " base_labels ARRAY<STRING>, labels ARRAY<STRING>, score DOUBLE,"
    " detections ARRAY<STRUCT<start: BIGINT, stop: BIGINT, label: STRING, confidence: DOUBLE>>"
)


class Detection(NamedTuple):
    """A match spanning the zero-based word offsets `[start, stop)`."""

    start: int
    stop: int
    label: str
    confidence: float


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Scan the full `text` of each document for license statements.

    Words are runs of ASCII letters, digits and non-ASCII characters. Returns one row per input row:
      n_words                        the number of words.
      n_base, first_word, last_word  the base phrase match count, and first and last start offsets.
      base_labels                    the sorted labels of the base phrase matches.
      detections                     the rule matches that were not suppressed, in text order.
      labels                         the sorted labels of base phrase matches and detections.
      score                          the highest detection confidence, or 0.

    A null or empty text has no words and no matches. Null and duplicate ids pass through.
    """
    schema = StructType.fromDDL(SCAN_RESULT_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner(rules)
        for chunk in iter_text_chunks(batches):
            texts = chunk["text"].fill_null("").cast(pa.large_binary()).to_pylist()
            rows = [
                {"doc_id": doc_id, **scanner.findings(text)}
                for doc_id, text in zip(chunk["doc_id"].to_pylist(), texts)
            ]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return select_texts(docs).mapInArrow(scan_batches, schema)


class LicenseScanner:
    """Matches the base phrases and detection rules against one text at a time."""

    def __init__(self, rules: Sequence[Rule]):
        base = [
            Rule(label, text.split()[0], text, 1.0)
            for text, label in BASE_PHRASES.items()
        ]
        self._base = _index_rules_by_keyword(base)
        self._rules = _index_rules_by_keyword(rules)
        self._keywords = frozenset(self._base) | frozenset(self._rules)
        separators = bytes(code for code in range(128) if not chr(code).isalnum())
        self._folding = bytes.maketrans(
            string.ascii_uppercase.encode() + separators,
            string.ascii_lowercase.encode() + b" " * len(separators),
        )

    def findings(self, text: bytes) -> dict:
        words = text.translate(self._folding).split()
        keywords = self._keywords.intersection(words)
        normalized_text = (
            f" {b' '.join(words).decode(errors='replace')} " if keywords else ""
        )
        base_matches = list(_find_matches(self._base, keywords, normalized_text))
        detections = resolve_overlaps(
            _find_matches(self._rules, keywords, normalized_text)
        )
        return {
            "n_words": len(words),
            "n_base": len(base_matches),
            "first_word": min((match.start for match in base_matches), default=None),
            "last_word": max((match.start for match in base_matches), default=None),
            "base_labels": sorted({match.label for match in base_matches}),
            "labels": sorted({match.label for match in base_matches + detections}),
            "score": max((match.confidence for match in detections), default=0.0),
            "detections": [match._asdict() for match in detections],
        }


def resolve_overlaps(matches: Iterable[Detection]) -> list[Detection]:
    """Suppress overlapping matches. `matches` must be in rule order.

    A match contained in a longer one is dropped, since the longer one covers more of the statement.
    Identical or partially overlapping spans are resolved by highest confidence, then longest span,
    then earliest start, then rule order.
    """
    outermost, max_stop = [], 0
    for match in sorted(matches, key=lambda m: (m.start, -m.stop, -m.confidence)):
        if match.stop > max_stop:
            outermost.append(match)
            max_stop = match.stop

    selected, covered_offsets = [], set()
    for match in sorted(outermost, key=lambda m: (-m.confidence, m.start - m.stop)):
        if covered_offsets.isdisjoint(span := range(match.start, match.stop)):
            selected.append(match)
            covered_offsets.update(span)
    return sorted(selected)


def _index_rules_by_keyword(
    rules: Sequence[Rule],
) -> dict[bytes, list[tuple[int, re.Pattern, Rule]]]:
    index = defaultdict(list)
    for rank, rule in enumerate(rules):
        index[rule.keyword.encode()].append(
            (rank, re.compile(f" (?:{rule.pattern})(?= )"), rule)
        )
    return dict(index)


def _find_matches(
    index: dict, keywords: Iterable[bytes], text: str
) -> Iterator[Detection]:
    """Run the rules indexed under `keywords` on `text`, which must have spaces around each word."""
    for _, pattern, rule in sorted(
        entry for word in keywords for entry in index.get(word, ())
    ):
        start = char_offset = 0
        for match in pattern.finditer(text):
            start += text.count(" ", char_offset, match.start())
            char_offset = match.start()
            yield Detection(
                start, start + match[0].count(" "), rule.label, rule.confidence
            )
