"""Predefined queries over a folder of Parquet tables. Each takes a SparkSession and the folder path."""
