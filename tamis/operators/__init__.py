"""General-purpose DataFrame operators, independent of any particular study."""
