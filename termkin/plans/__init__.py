"""Batch jobs and reports over the book, delivery and document tables.

Functions that take `data_dir` read their input tables from it (see `termkin.sources.tables`) and
return a DataFrame. Those that take `output` also publish the result to that directory (see
`termkin.sources.store`) and return the stored data. If `output` is omitted, a temporary directory
is used.

Each module has a companion `<module>_sql.py` with unoptimized DuckDB SQL reference queries that
define the expected results. The tests compare the two implementations.
"""
