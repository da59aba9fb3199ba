"""Predefined queries. Each takes a SparkSession and a raw data directory and returns a DataFrame.

No setup is required. The tables that a query reads are built on first use in a scratch warehouse,
which later queries in the same Spark application reuse as long as the raw files are unchanged.
Map columns are returned as JSON strings.
"""
