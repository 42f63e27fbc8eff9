"""Structured Streaming jobs over broker topics.

Every job is a pair: a pure transformation of a streaming message DataFrame
(usable on a batch DataFrame too) and a ``start_*`` function that attaches a
fault-tolerant sink with a checkpoint.
"""
