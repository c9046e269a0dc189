"""Toxicity scoring with a weighted lexicon, matched against normalized text in a single Aho-Corasick pass."""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from headword.llm.arrays import release_unused_memory
from headword.llm.folding import TextNormalizer

# Harmless phrases that contain a common English insult.
EXCEPTION_PHRASES = (
    "circus clown",
    "clown fish",
    "dumb waiter",
    "garbage collect*",
    "idiot proof",
    "jerk chicken",
    "pathetic fallacy",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash bin*",
    "trash can",
    "trash cans",
)
# A match is unscaled in a text of this many words. Word counts are padded to smooth the scaling for short texts.
REFERENCE_WORD_COUNT = 100
PADDING_WORDS = 25


def length_factor(n_words: int) -> float:
    """Return the length normalization factor for a match in a text of ``n_words`` words."""
    return math.sqrt((REFERENCE_WORD_COUNT + PADDING_WORDS) / (n_words + PADDING_WORDS))


class TermMatcher:
    """Counts terms in normalized text. A term is a word or phrase; a trailing ``*`` makes it a prefix match."""

    def __init__(self, terms: Iterable[str], exceptions: Iterable[str]):
        self.fold = TextNormalizer()
        self._automaton = ahocorasick.Automaton()
        for term_id, term in [
            *enumerate(terms),
            *((None, phrase) for phrase in exceptions),
        ]:
            if normalized := self.fold(term):
                pattern = f" {normalized}" if term.endswith("*") else f" {normalized} "
                self._automaton.add_word(pattern, (term_id, len(pattern)))
        self._automaton.make_automaton()

    def count(self, normalized_text: str) -> Counter[int]:
        """Return occurrence counts by term index, excluding matches inside exception phrases."""
        hits = (
            self._automaton.iter(f" {normalized_text} ") if len(self._automaton) else ()
        )
        counts, exception_end = Counter(), -1
        for _, is_term, end, term_id in sorted(
            (end - size, idx is not None, end, idx) for end, (idx, size) in hits
        ):
            if not is_term:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                counts[term_id] += 1
        return counts


@dataclass(frozen=True)
class ToxicityLexicon:
    """Weighted terms, either hand-written or learned by ``toxicity_training.learn_lexicon``.

    A text's score is the sigmoid of ``bias`` plus the sum of its match weights, with the sum
    normalized by the square root of the text length. Matches inside ``exceptions`` are ignored.
    """

    weights: Mapping[str, float]
    bias: float = -4.0
    exceptions: Sequence[str] = EXCEPTION_PHRASES

    def to_json(self) -> str:
        """Serialize the lexicon to human-readable JSON for storage, review and editing."""
        return json.dumps(asdict(self), ensure_ascii=False, indent=1)

    @classmethod
    def from_json(cls, text: str) -> ToxicityLexicon:
        fields = json.loads(text)
        return cls(fields["weights"], fields["bias"], tuple(fields["exceptions"]))

    def score(self, text: Column | str) -> Column:
        """Score each full text from 0 to 1. Null and empty texts score the same as texts with no matches."""

        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            matcher = TermMatcher(self.weights, self.exceptions)
            weights = list(self.weights.values())

            def score_text(value: pa.Scalar) -> float:
                normalized = matcher.fold(value.as_py())
                total = sum(
                    weights[term_id] * count
                    for term_id, count in matcher.count(normalized).items()
                )
                return 0.5 + 0.5 * math.tanh(
                    (self.bias + total * length_factor(normalized.count(" ") + 1)) / 2
                )

            for texts in batches:
                release_unused_memory()
                yield pa.array(map(score_text, texts), pa.float64(), size=len(texts))

        return arrow_udf(score_batches, "double")(text)

    def keep_clean(
        self, documents: DataFrame, threshold: float = 0.7, text_col: str = "text"
    ) -> DataFrame:
        """Drop rows that score at or above ``threshold``. Rows are scored independently, without a shuffle."""
        return documents.filter(self.score(text_col) < threshold)
