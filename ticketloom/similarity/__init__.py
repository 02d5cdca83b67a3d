"""Domain-agnostic similarity joins, search and clustering within groups of rows.

The operators take *items*: a DataFrame with a unique bigint ``id``, a ``features`` column and
non-null group columns. Rows are compared only within their group. Features are valid vectors of the
same dimension or, for clustering, sorted token lists. Items are read more than once, so pass a
materialized DataFrame.
"""
