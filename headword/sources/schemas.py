"""Explicit schemas for the input tables. Schema inference is never used."""

TEXTS = "text_id bigint, batch_id bigint, lang string, text string, written_at timestamp, arrived_at timestamp"

KEYED_TEXTS = (
    "entry_id bigint, batch_id bigint, line_key bigint, lang string, text string, "
    "sent_at timestamp, arrived_at timestamp"
)

# Counts are read as bigint, whether the files store 32-bit or 64-bit integers.
TERM_COUNTS = (
    "batch_id bigint, lang string, term string, freq bigint, arrived_at timestamp"
)

NGRAM_COUNTS = "batch_id bigint, lang string, original_form string, freq bigint"

# Two-column schemas for callers that specify a single language for all rows.
PLAIN_TERM_COUNTS = "term string, freq bigint"

PLAIN_NGRAM_COUNTS = "original_form string, freq bigint"

REQUESTS = "request_id bigint, route string, lang string, body string, sent_at timestamp, arrived_at timestamp"

ANNOTATED_SENTENCES = "sentence_id bigint, lang string, fold string, tokens array<struct<form: string, lemma: string>>"

LEXICON = "lang string, model string, form string, lemma string"
