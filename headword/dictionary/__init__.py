"""Dictionary maintenance: auditing entries, finding coverage gaps and comparing versions.

Unless documented otherwise, functions that take texts skip rows with a null language or text, and
``lang`` in the result is the resolved language.
"""
