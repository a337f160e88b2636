"""Passenger jobs: each function takes (spark, data_dir, ...) and returns a DataFrame.

Where the result can be stated in SQL, the module carries that SQL as a
constant beside the job; the tests run it in DuckDB and compare.
"""
