"""Daily article schedule: each run date maps to the article whose id equals its ISO weekday."""
