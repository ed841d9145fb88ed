"""Spark jobs for ingesting, validating, modelling and reporting on e-commerce data."""

__version__ = "0.1.0"
