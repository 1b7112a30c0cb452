"""End-to-end jobs: each reads a data folder and returns (or writes) a table.

Every job takes a ``SparkSession`` and the folder holding the stored tables,
so any job can be pointed at any copy of the data.
"""
