"""Service request datasets and reports, implemented as DataFrame transformations."""
