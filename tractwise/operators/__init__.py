"""Reusable DataFrame transformations for the jobs. None of them reads or writes a table."""
