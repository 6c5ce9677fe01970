"""Scheduled batch jobs. Each is safe to rerun after an interruption at any point."""
