"""Jobs that prepare text for training language models.

Each module holds one operator with a general interface (DataFrames in,
DataFrames out); ``queries`` applies them to a folder of Parquet tables.
"""
