"""Predefined queries over a folder of the service's tables.

Each takes a Spark session and that folder, and returns a DataFrame. They are dry runs: posts get
the folder's scripted responses, services consume a replay of the tables, and all job output goes to
a scratch folder.

Where a query can be expressed in SQL, a constant next to it holds the equivalent DuckDB SQL, which
uses none of the library's code. The tests compare the two results.
"""
