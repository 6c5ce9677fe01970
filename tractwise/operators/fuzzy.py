"""Fuzzy-match misspelled addresses against a lookup table without a cross join.

If a street name is split into ``k + 1`` segments, any ``k`` edits leave at least one segment intact
and near its original offset (Li, Deng, Wang and Feng, "Pass-Join", 2011). Candidates can therefore
be generated by an equi-join on house number, street length and segment, with no false negatives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractwise.functions.addresses import plain_address
from tractwise.operators.geocoding import filter_valid_coordinates

_BLOCKING_KEYS = ["number", "length", "piece_no", "piece"]


def match_addresses(
    addresses: DataFrame, address_points: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Match each distinct ``address`` to the most similar address point with valid coordinates.

    House numbers must match exactly. Case, spacing and anything after a comma are ignored.
    Candidates are ranked by street edit distance, then by lowest ``point_id``. Addresses with no
    match within ``max_edits`` are kept, with null match columns.
    """
    point = F.struct(
        "point_id", F.col("address").alias("matched_address"), "lat", "long"
    )
    segment_index = (
        _parse_addresses(filter_valid_coordinates(address_points))
        .groupBy("number", "street")
        .agg(F.min(point).alias("entry"))
        .withColumn("length", F.length("street"))
        .withColumn("piece_no", F.explode(F.sequence(F.lit(0), F.lit(max_edits))))
        .withColumn("piece", _street_segment(max_edits, shift=F.lit(0)))
        .withColumnRenamed("street", "known_street")
    )
    best_matches = (
        _generate_probes(_parse_addresses(addresses), max_edits)
        .join(segment_index, _BLOCKING_KEYS)
        .withColumn("edits", F.levenshtein("street", "known_street", max_edits))
        .filter(F.col("edits") >= 0)
        .groupBy("address")
        .agg(F.min(F.struct("edits", "entry.*")).alias("best"))
    )
    match_columns = ("point_id", "matched_address", "edits", "lat", "long")
    joined = addresses.join(best_matches, "address", "left")
    return joined.select("address", *(f"best.{name}" for name in match_columns))


def _parse_addresses(df: DataFrame) -> DataFrame:
    """Split normalized addresses into ``number`` and ``street``, dropping unparseable rows."""
    normalized = plain_address(F.col("address"))
    parts = F.split(normalized, " ", 2)
    return df.filter(normalized.rlike(r"\A[0-9]+ ")).withColumns(
        {"number": F.get(parts, 0), "street": F.get(parts, 1)}
    )


def _generate_probes(addresses: DataFrame, max_edits: int) -> DataFrame:
    """Generate every street substring that could equal a segment of a similar street.

    It is sufficient to probe segment ``i`` with at most ``i`` edits before it and the rest after.
    """
    variants = [
        F.struct(
            F.lit(length_diff).alias("growth"),
            F.lit(i).alias("piece_no"),
            F.lit(shift).alias("shift"),
        )
        for length_diff in range(-max_edits, max_edits + 1)
        for i in range(max_edits + 1)
        for shift in range(-i, i + 1)
        if abs(length_diff - shift) <= max_edits - i
    ]
    return (
        addresses.select("address", "number", "street", F.inline(F.array(*variants)))
        .withColumn("length", F.length("street") - F.col("growth"))
        .withColumn("piece", _street_segment(max_edits, F.col("shift")))
    )


def _street_segment(max_edits: int, shift: Column) -> Column:
    """Extract segment ``piece_no`` of ``street``, sized for ``length`` and offset by ``shift``."""
    start = F.floor(F.col("length") * F.col("piece_no") / (max_edits + 1))
    end = F.floor(F.col("length") * (F.col("piece_no") + 1) / (max_edits + 1))
    return F.col("street").substr(
        (start + shift + 1).cast("int"), (end - start).cast("int")
    )
