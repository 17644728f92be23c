"""Run data quality checks on a shop's raw customer export and publish it with masked card numbers."""
