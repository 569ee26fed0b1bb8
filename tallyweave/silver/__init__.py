"""Silver (cleansed) layer: one typed row per ledger line, and standardized master data."""
