"""Named queries over a folder of tables, each a function of (spark, folder).

Every query reads the tables it needs from the folder it is given (one Parquet
file per table, ``<folder>/<table>.parquet``) and returns a lazy DataFrame.
Queries that run a streaming job or write a lake or database do so into a
fresh folder under the session's checkpoint folder and return what was
written, read back.
"""
