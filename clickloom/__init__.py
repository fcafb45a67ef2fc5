"""Cleaning, modelling and scoring of ad impressions on Apache Spark."""

__version__ = "0.1.0"
