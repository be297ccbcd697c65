"""DataFrame transformations. Each takes a DataFrame first, for chaining with ``transform``."""
