"""Grocery order warehouse and basket analytics on Apache Spark."""
