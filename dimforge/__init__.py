"""dimforge: a Spark-native loader that turns wide, all-text sales extracts into a
normalized dimensional warehouse (eight dimensions and one fact table), audits it,
publishes it atomically and answers profiling and revenue reports over it."""

__all__ = ["__version__"]

__version__ = "0.1.0"
