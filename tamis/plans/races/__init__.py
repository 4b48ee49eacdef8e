"""Parse race results from fetched pages and analyze the distribution of finishing times."""
