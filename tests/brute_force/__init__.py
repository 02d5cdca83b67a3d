"""Brute-force, Spark-free reference implementations used to verify the Spark jobs in tests."""
