"""Training, tuning, evaluating, tracking and applying MLlib models."""
