"""End-to-end jobs over a folder of tables, and named ingest presets."""
