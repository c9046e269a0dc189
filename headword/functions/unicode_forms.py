"""Unicode normalization of token arrays, for which Spark has no built-in function.

Tokens that normalization leaves unchanged are returned as null to avoid a redundant lookup.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from headword.functions.arrow_lists import replace_list_values


def _normalize_tokens(tokens: Column, normalize: Callable[[str], str]) -> Column:
    def normalize_batch(token_lists: pa.Array) -> pa.Array:
        encoded = token_lists.flatten().dictionary_encode()
        distinct_tokens = encoded.dictionary.to_numpy(zero_copy_only=False)
        normalized = [
            result if (result := normalize(token)) != token else None
            for token in distinct_tokens
        ]
        return replace_list_values(
            token_lists,
            pa.array(normalized, token_lists.type.value_type).take(encoded.indices),
        )

    return arrow_udf(normalize_batch, "array<string>")(tokens)


def normalize_nfc(tokens: Column) -> Column:
    """Normalize each token to NFC, composing combining accents with their base letters."""
    return _normalize_tokens(tokens, lambda token: unicodedata.normalize("NFC", token))


def normalize_nfc_lower(tokens: Column) -> Column:
    """Normalize each token to NFC, then lowercase it using Unicode's locale-independent rules."""
    return _normalize_tokens(
        tokens, lambda token: unicodedata.normalize("NFC", token).lower()
    )
