"""kibble: a Spark-native retail warehouse for pet-shop sales.

It imports flat sales exports (CSV or Parquet), normalises them into six dimensions and a
sales fact with deterministic survivors, surrogate keys and integrity checks, and publishes
report tables on products, customers, time, stores, suppliers and product quality.
"""

__version__ = "0.1.0"
