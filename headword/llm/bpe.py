"""Byte-pair encoding (BPE) and decoding that match the output of the tokenizers library.

Each task processes its partition in slices of a few megabytes. It deduplicates the words in a slice,
applies the BPE merges to all of them in one batch (see ``pair_index``), and maps the resulting tokens
back to the input texts. No shuffle is required.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from headword.llm.arrays import (
    bounded_slices,
    to_list_array,
    lengths_to_offsets,
    release_unused_memory,
    unpack_binary,
)
from headword.llm.frames import MEGABYTE
from headword.llm.pair_index import MergeRules
from headword.llm.pre_tokenizing import (
    SPECIAL_TOKEN_MARKER,
    WordSplitter,
    byte_level_alphabet,
    split_into_chunks,
)
from headword.plans.sharing import broadcast_by_value

SLICE_BYTES = 4 * MEGABYTE
SLICE_TOKENS = 1_000_000
UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def _concat_selected_lists(
    lists: pa.Array, indices: pa.Array, offsets: np.ndarray
) -> pa.Array:
    """Select ``lists`` by ``indices`` and concatenate them within each range delimited by ``offsets``."""
    selected = lists.take(indices)
    return pa.ListArray.from_arrays(selected.offsets.take(offsets), selected.values)


class BytePairModel:
    """A byte-level BPE tokenizer loaded from tokenizers JSON, with optional end-of-word suffixes."""

    def __init__(self, description: str):
        config = json.loads(description)
        model = config["model"]
        added_tokens = config["added_tokens"]
        decoder = config["decoder"]
        if model["type"] != "BPE" or any(map(model.get, UNSUPPORTED_MODEL_OPTIONS)):
            raise ValueError(
                f"Only BPE models without {', '.join(UNSUPPORTED_MODEL_OPTIONS)} are supported."
            )
        if any(
            " " in token["content"] or any(map(token.get, UNSUPPORTED_TOKEN_OPTIONS))
            for token in added_tokens
        ):
            raise ValueError(
                "Added tokens must be matched as they are written, and hold no space."
            )
        if decoder is not None and decoder["type"] != "ByteLevel":
            raise ValueError(f"This decoder is not supported: {decoder}")

        vocab = model["vocab"]
        special_tokens = {token["content"]: token["id"] for token in added_tokens}
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._merges = MergeRules(
            np.array(
                [
                    (vocab[left], vocab[right], vocab[left + right])
                    for left, right in pairs
                ]
            )
        )
        self._split = WordSplitter(
            config, Tokenizer.from_str(description), special_tokens
        )
        self._inner_ids = np.array(
            [vocab[char] for char in byte_level_alphabet()], np.int32
        )
        self._last_ids = np.array(
            [
                vocab[char + (model["end_of_word_suffix"] or "")]
                for char in byte_level_alphabet()
            ]
        )
        self._special_words = pa.array(
            [SPECIAL_TOKEN_MARKER + token.encode() for token in special_tokens],
            pa.binary(),
        )
        self._special_ids = np.array(list(special_tokens.values()), np.int32)

        # Without a decoder, the tokenizers library joins the raw vocabulary strings with spaces.
        self._separator = b" " if decoder is None else b""
        char_to_byte = {
            ord(char): byte for byte, char in enumerate(byte_level_alphabet())
        }
        id_to_bytes = {
            token_id: (
                token.translate(char_to_byte).encode("latin-1")
                if decoder and token not in special_tokens
                else token.encode()
            )
            for token, token_id in (vocab | special_tokens).items()
        }
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        special_idx = pc.index_in(words, self._special_words)
        data, offsets = unpack_binary(
            pc.if_else(special_idx.is_valid(), SPECIAL_TOKEN_MARKER, words), np.uint8
        )
        symbols = self._inner_ids[data]
        last_idx = offsets[1:] - 1
        symbols[last_idx] = self._last_ids[data[last_idx]]
        symbols[last_idx[pc.indices_nonzero(special_idx.is_valid())]] = (
            self._special_ids[special_idx.drop_null().to_numpy()]
        )
        tokens, offsets = self._merges.apply(symbols, offsets)
        return to_list_array(tokens, np.diff(offsets))

    def encode(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Encode ``texts`` into lists of token ids, yielding one array per slice."""
        for row_slice in bounded_slices(
            pc.binary_length(texts).fill_null(0).to_numpy(), SLICE_BYTES
        ):
            release_unused_memory()
            chunks, text_offsets = split_into_chunks(texts[row_slice])
            chunks = chunks.dictionary_encode()
            words, chunk_offsets = self._split(chunks.dictionary)
            words = words.dictionary_encode()
            chunk_ids = _concat_selected_lists(
                self._encode_words(words.dictionary), words.indices, chunk_offsets
            )
            yield _concat_selected_lists(chunk_ids, chunks.indices, text_offsets)

    def decode(self, id_lists: pa.Array) -> Iterator[pa.Array]:
        """Decode lists of token ids into texts, yielding one array per slice."""
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        for row_slice in bounded_slices(lengths, SLICE_TOKENS):
            ids = id_lists[row_slice].flatten().fill_null(-1).to_numpy()
            tokens = self._spellings.take(
                pa.array(ids, mask=(ids < 0) | (ids >= len(self._spellings)))
            )
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[lengths_to_offsets(lengths[row_slice])]
            texts = pc.binary_join(
                to_list_array(tokens.drop_null(), np.diff(offsets)), self._separator
            )
            yield pa.array(
                (text.as_py().decode(errors="replace") for text in texts),
                pa.string(),
                size=len(texts),
            )


class BytePairCodec:
    """Column functions for the tokenizer file at ``path``, which is read on the driver and broadcast.

    Each row is processed independently and in full. Null texts and null lists are treated as empty.
    Special tokens in the input are encoded to their ids, but none are inserted. Truncation and padding
    are not applied. Decoding keeps special tokens and skips null and unknown ids.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._model = broadcast_by_value(
            spark, BytePairModel(Path(path).read_text("utf-8"))
        )

    def _column(
        self,
        func: Callable[[BytePairModel, pa.Array], Iterator[pa.Array]],
        return_type: str,
    ) -> Callable:
        broadcast_model = self._model

        def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                yield from func(broadcast_model.value, batch)

        return arrow_udf(process_batches, return_type)

    def encode(self, text: Column | str) -> Column:
        """Encode each text into an array of token ids."""
        return self._column(BytePairModel.encode, "array<int>")(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode each array of token ids into text."""
        return self._column(BytePairModel.decode, "string")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode each text in a single pass, returning a struct of ``ids`` and ``decoded``."""

        def encode_and_decode(
            model: BytePairModel, texts: pa.Array
        ) -> Iterator[pa.Array]:
            for ids in model.encode(texts):
                for decoded in model.decode(ids):
                    yield pa.StructArray.from_arrays(
                        [ids[: len(decoded)], decoded], ["ids", "decoded"]
                    )
                    ids = ids[len(decoded) :]

        return self._column(
            encode_and_decode, "struct<ids: array<int>, decoded: string>"
        )(text)
