"""Trip ingestion and tip analysis from raw monthly taxi CSV files, with every rejected line tracked."""
