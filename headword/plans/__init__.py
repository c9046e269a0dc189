"""Query plan patterns that keep jobs balanced and fault-tolerant on large, skewed input.

By convention throughout the library, sort-based aggregations and joins list the highest-cardinality
key first, as in ``(form, lang)``. Spark's sorter caches an eight-byte prefix of that key and only
has to fetch the full rows to break ties.
"""
