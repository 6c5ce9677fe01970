"""Address validation and normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Case-insensitive phrases that identify placeholder addresses and intersections.
VAGUE_PHRASE = "specific address"
INTERSECTION_PHRASE = "intersection"


def names_a_place(address: Column) -> Column:
    """Check that the address is non-null and not a placeholder such as ``No specific address``."""
    return address.isNotNull() & ~address.rlike(f"(?i){VAGUE_PHRASE}")


def can_be_looked_up(address: Column) -> Column:
    """Check that the address is eligible for lookup: not null, a placeholder or an intersection."""
    return address.isNotNull() & ~address.rlike(
        f"(?i){INTERSECTION_PHRASE}|{VAGUE_PHRASE}"
    )


def normalize_address(address: Column) -> Column:
    """Uppercase and trim the address, and collapse repeated spaces."""
    return F.regexp_replace(F.trim(F.upper(address)), " {2,}", " ")


def plain_address(address: Column) -> Column:
    """Normalize the part of the address before the first comma, dropping unit suffixes."""
    return normalize_address(F.substring_index(address, ",", 1))
