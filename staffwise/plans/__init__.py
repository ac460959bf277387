"""Runnable jobs: each takes a session and a data folder and returns a DataFrame.

Jobs read the landed feed tables (``<root>/<table>.parquet``), build the
derived tables they need through ``HrData`` and apply the operators.  Every
job is lazy: nothing runs until the caller acts on the result.
"""
