"""Batch jobs. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Each module's ``*_sql`` counterpart provides equivalent DuckDB SQL, used as a reference in tests.
"""
