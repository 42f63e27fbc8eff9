"""DataFrame-to-DataFrame operators over transactions, messages and lakes.

Each operator is a plain function of DataFrames, composable with
``DataFrame.transform``; none of them performs I/O.
"""
