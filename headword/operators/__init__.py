"""DataFrame transformations for lemmatizing texts, keyed lines, counts and requests."""
