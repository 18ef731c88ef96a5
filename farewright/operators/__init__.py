"""DataFrame transformations. They take column names as arguments, so they work with any schema."""
