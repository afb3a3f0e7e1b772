"""Batch and streaming e-commerce event analytics on Apache Spark."""

__version__ = "0.1.0"
