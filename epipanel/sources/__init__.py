"""Reading landed tables, parsing the feed, CSV extracts and stored tables."""
