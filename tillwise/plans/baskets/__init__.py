"""Market basket analysis for bundling and upselling."""
