"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable

import duckdb
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from firstlight.llm.tokenizer import tokenizer_path
from firstlight.llm.words import WORD_PATTERN
from firstlight.sources.datasets import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, source STRING"
# Column names the operators also use, added to inputs to catch name collisions.
CONFLICTING_COLUMNS = (
    "row text_hash block size node digest start ids kept score spans copies place weight n_removed"
).split()
EDGE_CASE_TEXTS = [None, "", " \t\r\n", "one", "Ünï cödé  x 🙂 é\x00 <|endoftext|>"]


def generate_text(n_words: int, seed: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Replace `n_edits` randomly chosen words in `text` with new ones."""
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def documents(spark, rows: Iterable[tuple], n_partitions: int = 3):
    """Build a DataFrame from (doc_id, text[, source]) rows and add `CONFLICTING_COLUMNS`."""
    rows_with_source = [(*row, "web")[:3] for row in rows]
    df = create_small_dataframe(spark, rows_with_source, DOCUMENT_SCHEMA).repartition(
        n_partitions
    )
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def collect_multiset(df, *columns) -> Counter:
    return Counter(tuple(row) for row in df.select(*columns or df.columns).collect())


def find_connected_components(
    nodes: list[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def make_reference_encoder(name: str):
    """Return a function that encodes one full text using the tokenizer library directly."""
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def fetch_sql_multiset(sql: str, data_dir: str) -> Counter:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return Counter(connection.sql(sql).fetchall())
