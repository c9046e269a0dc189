import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from headword.llm.bpe import BytePairCodec, BytePairModel
from headword.llm.pair_index import MergeRules
from headword.llm.pre_tokenizing import STABLE_CHAR_RANGES
from tests.helpers import make_df, get_physical_plan

# Synthetic texts that cover tokenizer edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "It's  O'Neil'S 1984!!'s  \n x\xa0 y\x1c z\x85 \0",
    "ΟΔΥΣΣΕΥΣ İstanbul e\u0301 \u212b ǅ 한글 \u1112\u1161 日本語 😀👍🏽 ½",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|><|endoftext|><|endoftext|> </w> \uffff",
    "a" * 5001 + " " + "!" * 77 + " " + "ha" * 333,
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request):
    return Path(os.environ["TOKENIZER_DIR"], request.param)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(str(path))


@pytest.fixture(scope="module")
def model(path):
    return BytePairModel(path.read_text("utf-8"))


def round_trip_with_library(library, texts):
    ids = [
        encoded.ids
        for encoded in library.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]
    return list(zip(ids, library.decode_batch(ids, skip_special_tokens=False)))


def round_trip_with_model(model, texts):
    ids = pa.concat_arrays(list(model.encode(pa.array(texts, pa.string()))))
    return list(zip(ids.to_pylist(), pa.chunked_array(model.decode(ids)).to_pylist()))


def test_overlapping_pairs_merge_left_to_right_within_word_boundaries():
    tokens, offsets = MergeRules(np.array([(0, 0, 1), (1, 0, 2)])).apply(
        np.zeros(8, int), np.array([0, 5, 6, 8])
    )
    assert tokens.tolist() == [1, 2, 0, 1] and offsets.tolist() == [0, 2, 3, 4]


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="later merge"):
        MergeRules(np.array([(1, 0, 2), (0, 0, 1)]))


def test_rejects_unsupported_normalizers(path):
    with pytest.raises(ValueError, match="normalizer"):
        BytePairModel(
            json.dumps(
                json.loads(path.read_text("utf-8")) | {"normalizer": {"type": "NFKD"}}
            )
        )


@settings(deadline=None)
@given(st.lists(st.text() | st.text("ab' \n\xa0sΣé1.\u0301"), min_size=1, max_size=8))
def test_round_trip_matches_library_for_arbitrary_texts(model, library, texts):
    assert round_trip_with_model(model, texts) == round_trip_with_library(
        library, texts
    )


def test_round_trip_matches_library_for_all_stable_characters(model, library):
    chars = pa.array(map(chr, range(0xD800)))
    stable_chars = chars.filter(
        pc.match_substring_regex(chars, f"[{STABLE_CHAR_RANGES}]")
    ).to_pylist()
    texts = [f"A{char}b .{char}" for char in stable_chars]
    assert round_trip_with_model(model, texts) == round_trip_with_library(
        library, texts
    )


def test_codec_matches_library_for_edge_case_and_long_texts(spark, path, library):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "1 2 3 4, five! " * 160_000, None]
    codec = BytePairCodec(spark, str(path))
    df = make_df(spark, zip(texts), "text string").coalesce(1)
    expected = round_trip_with_library(library, texts)
    round_trip_df = df.select(codec.round_trip("text").alias("coded")).select("coded.*")
    two_step_df = df.select(codec.encode("text").alias("ids")).withColumn(
        "decoded", codec.decode("ids")
    )
    assert (
        list(map(tuple, round_trip_df.collect()))
        == expected
        == list(map(tuple, two_step_df.collect()))
    )
    assert "Exchange" not in get_physical_plan(round_trip_df)


def test_decoding_skips_null_and_unknown_ids(model, library):
    id_lists = pa.array([None, [], [500, None, 999_999, -1, 160]], pa.list_(pa.int32()))
    assert next(model.decode(id_lists)).to_pylist() == [
        "",
        "",
        library.decode([500, 160]),
    ]
