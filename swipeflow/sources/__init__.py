"""Readers: the feed's CSV files, the lakes, Parquet tables and broker topics."""
