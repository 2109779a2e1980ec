"""Receipt analytics on Spark: predict the trip type of each store visit from its scanned receipt lines."""

__version__ = "0.1.0"
