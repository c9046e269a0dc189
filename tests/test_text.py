import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from headword import is_word, join_lemmas, tokenize
from headword.functions.pairs import pack_pair, unpack_pair
from tests.helpers import make_df
from tests.odd_tables import SMILEY

EDGE_PUNCTUATION = ".,;:!?*()\"'-"
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"


def apply(spark, column_fn, values, data_type="string"):
    return [
        row[0]
        for row in make_df(spark, zip(values), f"value {data_type}")
        .select(column_fn("value"))
        .collect()
    ]


def reference_tokenize(text):
    tokens = []
    for chunk in re.split("[\t-\r ]", text):
        remainder = chunk.lstrip(EDGE_PUNCTUATION)
        word = remainder.rstrip(EDGE_PUNCTUATION)
        tokens += [chunk[: len(chunk) - len(remainder)], word, remainder[len(word) :]]
    return [token for token in tokens if token]


def test_tokenize_examples(spark):
    examples = {
        "The cats were running.": ["The", "cats", "were", "running", "."],
        "(cats), dogs!": ["(", "cats", "),", "dogs", "!"],
        "don't e-mail U.S.": ["don't", "e-mail", "U.S", "."],
        "cats$$$ dogs*** -?-": ["cats$$$", "dogs", "***", "-?-"],
        f"  cats\n\tdogs{NO_BREAK_SPACE}ran ": ["cats", f"dogs{NO_BREAK_SPACE}ran"],
        " \n": [],
        None: None,
    }
    assert apply(spark, tokenize, examples) == list(examples.values())


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.text(
            f"{EDGE_PUNCTUATION}ab\t\n\x0b\x0c\r \x00\x1f\x85{NO_BREAK_SPACE}{SMILEY}\\]^",
            max_size=20,
        ),
        min_size=40,
    )
)
def test_tokenize_matches_reference_implementation(spark, texts):
    assert apply(spark, tokenize, texts) == [reference_tokenize(text) for text in texts]


def test_tokenize_does_not_split_very_long_tokens(spark):
    text = "a-" * 200_000 + "." * 200_000
    assert apply(spark, tokenize, [text]) == [reference_tokenize(text)]


def test_is_word_requires_letter_from_any_script(spark):
    assert apply(spark, is_word, ["a1", "я", "한", "42", "...", SMILEY]) == [
        True,
        True,
        True,
        False,
        False,
        False,
    ]


def test_join_lemmas_strips_only_leading_and_trailing_control_characters(spark):
    lemma_lists = [["\x00a\x01", "", "b\x1f "], [NO_BREAK_SPACE], [], None]
    assert apply(spark, join_lemmas, lemma_lists, "array<string>") == [
        "a\x01  b",
        NO_BREAK_SPACE,
        "",
        None,
    ]


def test_pack_and_unpack_pair_round_trip(spark):
    pairs = [("", ""), ("1:", ":2"), (SMILEY, "a b"), ("x" * 12, "")]
    packed = pack_pair(col("first"), col("second"))
    assert (
        make_df(spark, pairs, "first string, second string")
        .select(*unpack_pair(packed))
        .collect()
        == pairs
    )
