"""Data quality at three levels: dataset metrics, checks on those metrics, and row-level rules."""
