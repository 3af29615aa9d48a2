"""Surf and marine-weather analytics on Spark, from landed feeds to marts, alerts and models."""

__version__ = "0.1.0"
