"""Named queries. Each takes ``(spark, data_dir)`` and returns a DataFrame without publishing it.

Each query module has a matching ``*_sql`` module with equivalent DuckDB SQL, and the tests
compare their results.
"""
