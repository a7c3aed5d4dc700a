"""The lake's Parquet tables, with writes that are safe to interrupt and retry."""
