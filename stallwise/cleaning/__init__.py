"""Clean and deduplicate raw listings into one validated, typed record per product."""
