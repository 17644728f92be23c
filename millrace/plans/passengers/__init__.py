"""Shipwreck passenger survival prediction, with manual run logging or autologging."""
