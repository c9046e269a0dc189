"""Column functions for tokenizing text and joining lemmas back into text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    encode,
    lit,
    regexp_extract_all,
    regexp_like,
    transform,
    when,
)

# Whitespace that delimits tokens. Other Unicode spaces, such as the no-break space, are not delimiters.
SEPARATORS = "\t\n\x0b\f\r "
# Punctuation that is split off the start and end of a word but preserved inside it, as in "e-mail".
EDGE_PUNCTUATION = ".,;:!?*()\"'-"
# U+0000 to U+0020: stripped from both ends of a lemmatized text.
PADDING_CHARS = "".join(map(chr, range(0x21)))


def _hex_escape(characters: str) -> str:
    return "".join(f"\\x{ord(character):02X}" for character in characters)


# Characters are listed individually: the JVM matches such a character class by table lookup, which makes
# tokenizing almost three times faster than with ranges or ``\s``.
TOKEN_PATTERN = f"[{_hex_escape(EDGE_PUNCTUATION)}]+|[^{_hex_escape(SEPARATORS)}]*[^{_hex_escape(SEPARATORS + EDGE_PUNCTUATION)}]"


def tokenize(text: Column | str) -> Column:
    """Split text into an ordered array of tokens; null input returns null.

    The text is split on whitespace. Each piece's leading punctuation, trailing punctuation and
    remaining text become one token each: ``(cats),`` yields ``(``, ``cats`` and ``),``.
    """
    return regexp_extract_all(text, lit(TOKEN_PATTERN), 0)


def is_word(token: Column | str) -> Column:
    """Check whether a token contains a letter in any script, which excludes numbers, punctuation and emoji."""
    return regexp_like(token, lit(r"\p{L}"))


def is_plain_word(token: Column | str) -> Column:
    """Check whether a token has only letters, accents, hyphens and apostrophes, unlike addresses, handles and codes."""
    return regexp_like(token, lit(r"\A\p{L}[\p{L}\p{M}'’-]*\z"))


def mask_non_words(tokens: Column | str) -> Column:
    """Replace non-word tokens with null, preserving word positions."""
    return transform(tokens, lambda token: when(is_word(token), token))


def strip_padding(text: Column | str) -> Column:
    """Strip spaces and control characters from both ends; Spark's ``trim`` only removes spaces."""
    return btrim(text, lit(PADDING_CHARS))


def join_lemmas(lemmas: Column | str) -> Column:
    """Join an array of lemmas with single spaces and strip the padding."""
    return strip_padding(array_join(lemmas, " "))


def utf16_sort_key(text: Column | str) -> Column:
    """Return a sort key for UTF-16 code unit order, which JVM and JavaScript callers use for strings.

    It differs from Spark's code point order only above U+FFFF: U+1F600 sorts before U+FF21.
    """
    return encode(text, "UTF-16BE")
