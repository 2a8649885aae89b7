"""Plan-versus-actual scoring of supervisors' safety activities, on Apache Spark."""

__version__ = "0.1.0"
