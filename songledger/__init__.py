"""songledger: Spark-native back-office analytics for a music publisher.

The library links usage reports to a catalog, derives and validates ownership
shares of work registrations, finds duplicate recordings, loads delimited
feeds, flattens landed streaming-service payloads and tags lyrics.  Every
operator is a function from DataFrames to a DataFrame; the jobs in
``songledger.plans`` wire them to tables stored as Parquet.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
