"""Spark jobs that ingest, refresh and analyse data from a perpetual-futures exchange."""

__version__ = "0.1.0"
