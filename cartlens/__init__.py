"""Profiling, cleaning, analytics and order models for marketplace data, built on Apache Spark."""
