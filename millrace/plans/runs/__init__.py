"""Experiment tracking exports. Exports overlap, so a run may appear more than once, always as an exact duplicate."""
