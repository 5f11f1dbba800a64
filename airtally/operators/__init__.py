"""General-purpose DataFrame transformations. The stateless ones also work on streams."""
