"""Label, predict and monitor the daily output of a fleet of solar sites on Apache Spark."""

__version__ = "0.1.0"
