"""Structured Streaming jobs. Each processes all available files and then stops.

Late records are never dropped, so there are no watermarks. Results do not depend on arrival order,
batch sizes or restarts.
"""
