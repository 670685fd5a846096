"""Predefined queries. Each takes a SparkSession and a folder of feeds, and returns a DataFrame.

Queries that run a job use their own scratch store. Each query module has a matching ``*_sql``
module with the equivalent DuckDB SQL, and the tests compare their results.
"""
