"""Training and evaluation on annotated sentences.

A sentence has a ``sentence_id``, a ``lang``, a ``fold`` and ``tokens``, an array of
``struct<form, lemma>``. Models are trained on the ``train`` fold and evaluated on the ``test`` fold.
"""
