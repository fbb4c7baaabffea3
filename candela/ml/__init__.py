"""Boosted-tree price models with time-ordered validation, on pyspark.ml."""
