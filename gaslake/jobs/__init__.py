"""Runnable jobs: each takes a SparkSession and a tables folder.

A tables folder holds one Parquet table per name in ``gaslake.tables``.  A
job reads what it needs with the declared schemas and returns a lazy
DataFrame; nothing is collected to the driver.
"""
