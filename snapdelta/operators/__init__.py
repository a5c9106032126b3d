"""DataFrame -> DataFrame operators: growth series, rankings, catalog, text, archive."""
