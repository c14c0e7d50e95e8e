"""All chat turns in these tests are synthetic."""

from itertools import compress

from tokenizers import Tokenizer

from firstlight.llm.preferences import ChatTemplate, format_preferences
from firstlight.llm.tokenizer import tokenizer_path
from firstlight.sources.datasets import create_small_dataframe
from tests.llm.corpus import generate_text

VOCABULARY_FILE = "byte_bpe_50k.json"
TEMPLATE = ChatTemplate("[", "]", ";")
ASK = ("user", "Why?")
GOOD = ("assistant", "Because.")
BAD = ("assistant", "Because")


def make_pair_rows(pair_id, chosen, rejected) -> list[tuple]:
    sides = {"chosen": chosen, "rejected": rejected}
    return [
        (pair_id, side, n, *turn)
        for side in sides
        for n, turn in enumerate(sides[side])
    ]


def formatted(spark, rows, **options) -> list:
    schema = "pair_id BIGINT, side STRING, turn INT, role STRING, text STRING"
    turns_df = create_small_dataframe(spark, rows, schema)
    turns_df = turns_df.repartition(3).selectExpr(
        "*", "1 AS place", "2 AS block", "3 AS chosen"
    )
    examples_df = format_preferences(
        turns_df, tokenizer_path(VOCABULARY_FILE), TEMPLATE, **options
    )
    return examples_df.orderBy("pair_id", "part").collect()


def test_shared_turns_are_rendered_once_and_only_responses_are_unmasked(spark):
    shared = [("system", "Be kind."), ASK, GOOD, ASK]
    [example] = formatted(
        spark, make_pair_rows(1, [*shared, GOOD, ASK, GOOD], [*shared, BAD, ASK, GOOD])
    )
    assert (example.status, example.prompt_turns) == ("ok", 4)
    assert (
        example.prompt == "[system]Be kind.;[user]Why?;[assistant]Because.;[user]Why?;"
    )
    assert example.rejected == "[assistant]Because;[user]Why?;[assistant]Because.;"

    decode = Tokenizer.from_file(tokenizer_path(VOCABULARY_FILE)).decode
    assert (
        decode(example.prompt_ids + example.chosen_ids)
        == example.prompt + example.chosen
    )
    assert len(example.chosen_mask) == len(example.chosen_ids)
    assert (
        decode(list(compress(example.chosen_ids, example.chosen_mask)))
        == "Because.;Because.;"
    )
    unmasked_ids = compress(example.rejected_ids, example.rejected_mask)
    assert decode(list(unmasked_ids)) == "Because;Because.;"


def test_formats_edge_case_pairs(spark, nothing_fits_broadcast):
    rows = [
        *make_pair_rows(1, [ASK, GOOD], [ASK, GOOD]),
        *make_pair_rows(2, [ASK, GOOD], [ASK]),
        *make_pair_rows(3, [GOOD], [BAD]),
        *make_pair_rows(4, [ASK, GOOD], []),
        *make_pair_rows(5, [(None, None), GOOD], [(None, ""), BAD]) * 2,
        *make_pair_rows(6, [ASK], [ASK, BAD]),
        (6, "chosen", None, *GOOD),
        (6, None, 0, *GOOD),
        *make_pair_rows(None, [ASK], [ASK]),
    ]
    actual = [
        (e.status, e.prompt, e.chosen, e.rejected) for e in formatted(spark, rows)
    ]
    question = "[user]Why?;"
    good = "[assistant]Because.;"
    bad = "[assistant]Because;"
    assert actual == [
        ("identical", question + good, "", ""),
        ("no_response", question, good, ""),
        ("no_prompt", "", good, bad),
        ("no_response", "", question + good, ""),
        ("ok", "[unknown];", good, bad),
        ("ok", question, good, bad),
    ]


def test_concatenated_parts_match_unsplit_pair(spark):
    shared = [(("user", "assistant")[n % 2], generate_text(5, n)) for n in range(25)]
    rows = make_pair_rows(
        1, [*shared, ("assistant", generate_text(100_000, 1)), *shared], [*shared, BAD]
    )
    [unsplit], parts = formatted(spark, rows), formatted(spark, rows, turns_per_part=10)
    assert len(parts) == 6
    for column in (
        "prompt",
        "chosen",
        "rejected",
        "prompt_ids",
        "chosen_ids",
        "chosen_mask",
    ):
        assert [item for part in parts for item in part[column]] == list(
            unsplit[column]
        )


def test_empty_input(spark):
    assert formatted(spark, []) == []
