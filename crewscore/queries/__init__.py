"""Predefined queries: each takes a SparkSession and a folder of Parquet tables, and returns a DataFrame.

They run the library's jobs with the standard settings in ``crewscore.queries.standard``. Jobs that
write use temporary storage and return their output, so the input folder is never modified.

Most modules have a companion ``_sql`` module with the equivalent DuckDB SQL. The tests compare the
results of the two.
"""
