"""Request-driven, per-tenant export of lake tables, built on Spark."""

__version__ = "0.1.0"
