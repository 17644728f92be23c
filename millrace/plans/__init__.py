"""The jobs, one package per subject.

In each package, functions from DataFrames to a DataFrame hold the logic, functions that take a session and paths
are the runnable jobs, and ``queries`` runs each of them on a folder of tables. Files under ``sql/`` state the same
results independently in DuckDB SQL, for the tests.
"""
