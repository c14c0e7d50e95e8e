"""Brute-force DuckDB reference implementations of the deduplication queries."""

WORDS_AFTER_SUBSTRING_DEDUP = r"""
WITH texts AS (
  SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
  SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
  SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS phrase FROM words
  WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
  QUALIFY count(*) OVER ahead = 50
), repeated AS (
  SELECT doc_id, place, true AS opens_repeat FROM windows
  QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase)
), judged AS (
  SELECT doc_id, place, word,
    count(opens_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) > 0 AS removed
  FROM words LEFT JOIN repeated USING (doc_id, place)
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
  sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

SIMILAR_VECTOR_GROUPS = """
WITH RECURSIVE usable AS MATERIALIZED (
  SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
  WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
    AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS MATERIALIZED (
  SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b ON len(a.vector) = len(b.vector)
  WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.9
), reached(vec_id, other) AS (
  SELECT vec_id, vec_id FROM embeddings
  UNION SELECT reached.vec_id, links.other FROM reached JOIN links ON links.vec_id = reached.other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
  min(other) AS component_id, vec_id = min(other) AS kept
FROM reached GROUP BY vec_id
"""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE texts AS (
  SELECT doc_id, regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
  ) AS words FROM documents
), words AS (
  SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), shingles AS MATERIALIZED (
  SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle FROM words
  WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
  QUALIFY count(*) OVER ahead = 5 OR place = 1
), sizes AS MATERIALIZED (
  SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id)
  GROUP BY doc_id
), meetings AS (
  SELECT a.doc_id, b.doc_id AS other, count(*) AS shared
  FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
  SELECT a.doc_id, other FROM meetings JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = other
  WHERE 100 * shared >= 75 * (a.n_shingles + b.n_shingles - shared)
), reached(doc_id, other) AS (
  SELECT doc_id, doc_id FROM documents
  UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""
