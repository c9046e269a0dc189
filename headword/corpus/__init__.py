"""Analytics on a lemmatized corpus: frequencies, phrases, an inverted index, networks and topics.

The input is a table of texts with ``text_id``, ``lang`` and ``text`` columns. Rows missing a language
or text are skipped, and ``lang`` in the output is the resolved language. A *word* is a token that
contains a letter.
"""
