"""DataFrame transformations that take column names as arguments and chain with ``DataFrame.transform``."""
