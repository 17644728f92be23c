"""Flower species classification using an external model file or a model trained on the cluster."""
