"""PySpark jobs for reporting, data loading, data quality and machine learning."""

__version__ = "0.1.0"
