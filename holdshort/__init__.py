"""Flight punctuality analytics on Spark: from raw reports to marts, models and live monitors."""

__version__ = "0.1.0"
