"""Reusable, table-agnostic DataFrame operators shared by the jobs."""
