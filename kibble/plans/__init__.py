"""Jobs: warehouse loads, reports over the warehouse, staging profiles and integrity checks.

Every report is a function from the warehouse DataFrames to a DataFrame; each also has a
``*_job(spark, base)`` entry that reads the tables from the folder ``base``.
"""
