"""Gold (warehouse) layer: staging views, the star schema, data quality checks and management reports."""
