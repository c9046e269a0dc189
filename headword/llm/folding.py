"""Text normalization that maps obfuscated spellings, such as homoglyphs and leetspeak, to a canonical form."""

from __future__ import annotations

import re
import unicodedata

# Maps each Latin letter to the digits and lowercase Latin, Cyrillic and Greek letters that resemble it.
# "1" can represent either "i" or "l", so all three normalize to "i".
HOMOGLYPHS = {
    "a": "4ɑаα",
    "b": "8вβ",
    "c": "сϲ",
    "d": "ԁ",
    "e": "3еε",
    "g": "9ɡ",
    "h": "нһ",
    "i": "1lıіӏι",
    "j": "ј",
    "k": "кκ",
    "m": "мμ",
    "n": "η",
    "o": "0оο",
    "p": "рρ",
    "q": "ԛ",
    "s": "5ѕ",
    "t": "7тτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "у",
}
# Greek capitals that resemble a different Latin letter than their lowercase forms do.
# They are replaced only in words that contain a Latin letter.
UPPERCASE_HOMOGLYPHS = {"Η": "h", "Ν": "n", "Υ": "y", "Ζ": "z"}
PARTLY_LATIN_WORD = re.compile(r"\b\w*?[A-Za-z]\w*")
# Symbols that are treated as letters when attached to a word, and as punctuation otherwise.
SYMBOL_SUBSTITUTIONS = {
    "s": re.compile(r"\$(?<!\$\$)(?=[^\W\d])"),
    "a": re.compile(r"@(?<=\w@)(?=\w)"),
}


class TextNormalizer(dict):
    """Normalizes text and caches the translation of each code point."""

    letters = str.maketrans(
        {glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs}
    )
    capitals = str.maketrans(UPPERCASE_HOMOGLYPHS)

    def __missing__(self, code: int) -> str:
        category = unicodedata.category(chr(code))
        if category == "Cf":
            self[code] = ""
        else:
            self[code] = (
                chr(code).lower().translate(self.letters)
                if category[0] in "LMN"
                else " "
            )
        return self[code]

    def __call__(self, text: str | None) -> str:
        """Lowercase ``text``, replace homoglyphs, strip invisible characters and join the words with single spaces.

        Accents are preserved because they distinguish words in many languages.
        """
        text = unicodedata.normalize("NFKC", text or "")
        for letter, pattern in SYMBOL_SUBSTITUTIONS.items():
            text = pattern.sub(letter, text)
        if any(capital in text for capital in UPPERCASE_HOMOGLYPHS):
            text = PARTLY_LATIN_WORD.sub(
                lambda match: match[0].translate(self.capitals), text
            )
        return " ".join(text.translate(self).split())
