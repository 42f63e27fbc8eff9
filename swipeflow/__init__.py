"""Spark-native processing of card-transaction feeds.

The library turns a card-transaction feed (a headered CSV table, or JSON and
comma-separated messages on a broker topic) into a cleaned report lake, loads
that lake into a relational report table, and answers the analytical questions
a payments data team asks of the same data: fraud rates, spending, card
velocity, data quality, broker health and streaming monitors.

Every step is a ``DataFrame -> DataFrame`` function built from native Spark
expressions, so the same code runs as a batch job and inside Structured
Streaming.  I/O lives at the edges, in :mod:`swipeflow.sources` and
:mod:`swipeflow.sinks`.
"""

__version__ = "0.1.0"
