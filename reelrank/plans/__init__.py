"""End-to-end batch jobs.  Each job takes a SparkSession and the folder that
holds the project's Parquet tables and returns a DataFrame."""
