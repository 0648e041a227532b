"""Clean and deduplicate raw deliveries to one row per title."""
