"""Classify requests into service and agency categories using a rules table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.operators.columns import create_local_dataframe
from tractwise.operators.joins import lookup_join
from tractwise.schema import AGENCY_CATEGORY, SERVICE_CATEGORY

OTHER = "other"
RULE_TYPES = {
    "rule_id": "bigint",
    "applies_to": "string",
    "match_text": "string",
    "category": "string",
}
MAX_INLINE_RULES = 200

# Standard service categories and their service names. Matching is exact and case-sensitive.
STANDARD_SERVICES = {
    "weather_related": (
        "Catch Basin Maintenance",
        "Sewer Issues",
        "Tree Maintenance",
        "Street Defects",
        "Street and Sidewalk Cleaning",
        "General Request - PUC",
        "Sidewalk or Curb",
        "Blocked Street or SideWalk",
        "Damaged Property",
    ),
    "health_related": (
        "General Request - HUMAN SERVICES AGENCY",
        "General Request - HUMAN RESOURCES",
        "General Request - AGING ADULT SERVICES",
        "General Request - MEDICAL EXAMINER",
        "General Request - DPH",
        "Child Request",
    ),
    "homeless_related": ("Encampments", "Homeless Concerns", "Abandoned Vehicle"),
}

# Standard agency categories, keyed by agency name prefix.
STANDARD_AGENCIES = {
    "DPW": "dpw",
    "Recology": "recology",
    "DPT": "dpt",
    "SFMTA": "sfmta",
    "RPD": "rpd",
    "PUC": "sfpuc",
    "DPH": "dph",
    "DBI": "dbi",
}

SERVICE_CATEGORIES = tuple(sorted([*STANDARD_SERVICES, OTHER]))

_SERVICE = "service_name"
_AGENCY = "agency_responsible"
CATEGORY_COLUMNS = {_SERVICE: SERVICE_CATEGORY, _AGENCY: AGENCY_CATEGORY}


class CategoryRules:
    """Categorization rules that match service names exactly and agency names by prefix.

    Matching is literal and case-sensitive. The lowest ``rule_id`` takes precedence; null and
    unmatched values map to ``other``. Up to ``max_inline`` rules are inlined as a CASE expression
    to avoid a join. Larger rule tables are joined. Both strategies support streaming DataFrames.
    """

    def __init__(self, rules: DataFrame, max_inline: int = MAX_INLINE_RULES):
        self._rules = rules.select(*RULE_TYPES)
        rule_rows = self._rules.take(max_inline + 1)
        self._inline = sorted(rule_rows) if len(rule_rows) <= max_inline else None

    @classmethod
    def standard(cls, spark: SparkSession) -> "CategoryRules":
        """Return the default rules, for use when there is no rules table."""
        rules = [
            (_SERVICE, name, category)
            for category, names in STANDARD_SERVICES.items()
            for name in names
        ]
        rules += [
            (_AGENCY, prefix, category)
            for prefix, category in STANDARD_AGENCIES.items()
        ]
        rule_rows = [(rule_id, *rule) for rule_id, rule in enumerate(rules, start=1)]
        return cls(create_local_dataframe(spark, rule_rows, RULE_TYPES))

    def apply(self, requests: DataFrame) -> DataFrame:
        """Add category columns for ``service_name`` and ``agency_responsible``, where present."""
        for input_col, output_col in CATEGORY_COLUMNS.items():
            if input_col not in requests.columns:
                continue
            if self._inline is None:
                requests = self._join(requests, input_col, output_col)
            else:
                requests = requests.withColumn(output_col, self._expression(input_col))
        return requests

    def _expression(self, input_col: str) -> Column:
        value = F.col(input_col)
        category = F.when(value.isNull(), OTHER)
        for rule in self._inline:
            if rule.applies_to == input_col:
                text = rule.match_text
                matches = (
                    value == text if input_col == _SERVICE else value.startswith(text)
                )
                category = category.when(matches, rule.category)
        return category.otherwise(OTHER)

    def _join(self, requests: DataFrame, input_col: str, output_col: str) -> DataFrame:
        """Apply the rules with one equi-join for exact matches, or one per prefix length."""
        rules = self._rules.filter(F.col("applies_to") == input_col)
        join_keys = [F.col(input_col)]
        if input_col == _AGENCY:
            prefix_lengths = rules.agg(F.collect_set(F.length("match_text"))).first()[0]
            join_keys = [F.substring(input_col, 1, length) for length in prefix_lengths]
        best_rules = rules.groupBy(F.col("match_text").alias("_key")).agg(
            F.min(F.struct("rule_id", "category")).alias("_rule")
        )
        null_rule = F.lit(None).cast(best_rules.schema["_rule"].dataType)
        requests = requests.withColumn("_best", null_rule)
        for key in join_keys:
            joined = lookup_join(requests.withColumn("_key", key), best_rules, ["_key"])
            requests = joined.withColumn("_best", F.least("_best", "_rule")).drop(
                "_key", "_rule"
            )
        return requests.withColumn(
            output_col, F.coalesce("_best.category", F.lit(OTHER))
        ).drop("_best")
