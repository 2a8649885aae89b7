"""Data model and business rules. This package has no Spark dependency."""
