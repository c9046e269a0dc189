"""Operators that prepare a corpus for training language models.

Nothing else in the library depends on this package. In addition to the core dependencies,
``toxicity`` requires pyahocorasick, and ``bpe`` requires regex and tokenizers.
"""
