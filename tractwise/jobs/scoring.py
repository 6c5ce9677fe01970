"""Train the request-level models once and use them to score new requests."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.concurrency import side_by_side
from tractwise.jobs.ingest import exclude_existing_ids
from tractwise.models import resolution, routing
from tractwise.operators.categories import CategoryRules
from tractwise.operators.copies import get_latest_records, hours_to_close
from tractwise.operators.validation import convert_types
from tractwise.schema import AGENCY_CATEGORY, REQUEST_ID, REQUESTED_AT
from tractwise.sources import catalog, files
from tractwise.sources.quarantine import quarantine
from tractwise.workspace import materialize

# Fetched records have no neighborhood yet, so resolution times are grouped by service only.
_GROUP_COLUMNS = ("service_name", "service_subtype")


def train_models(warehouse: DataFrame, rules: CategoryRules, model_dir: str) -> None:
    """Fit the resolution-time and routing models on the latest version of each request.

    The models are saved under ``model_dir``, which must be a new directory.
    """
    training_df = materialize(_prepare_model_inputs(warehouse, rules))

    def train_resolution_model() -> None:
        resolution.fit(training_df, _GROUP_COLUMNS).write.parquet(
            f"{model_dir}/resolution"
        )

    def train_routing_model() -> None:
        if (model := routing.fit(training_df)) is not None:
            model.save(f"{model_dir}/routing")

    side_by_side(warehouse.sparkSession, [train_resolution_model, train_routing_model])


def score_requests(
    entries: DataFrame,
    rules: CategoryRules,
    model_dir: str,
    table: str,
    quarantine_path: str,
    known: DataFrame | None = None,
) -> DataFrame:
    """Score fetched records with the models in ``model_dir`` and write the scores to ``table``.

    ``entries`` come from ``read_entries``; those with a reject reason are quarantined. Each id not
    in ``known`` gets one row, based on its latest version. The table is overwritten, so reruns
    create no duplicates. A prediction is null only if its model had no training data.
    """
    spark = entries.sparkSession
    routing_path = f"{model_dir}/routing"
    medians = spark.read.parquet(f"{model_dir}/resolution")
    routing_model = (
        PipelineModel.load(routing_path) if files.exists(spark, routing_path) else None
    )
    quarantine(entries.filter("reason IS NOT NULL"), quarantine_path)
    requests = convert_types(entries.filter("reason IS NULL"))
    if known is not None:
        requests = exclude_existing_ids(requests, known)
    routed_df = routing.predict(
        _prepare_model_inputs(requests, rules), routing_model
    ).drop(routing.TEXT_COLUMN)
    scores = resolution.predict(routed_df, medians, _GROUP_COLUMNS).select(
        REQUEST_ID,
        "actual_hours",
        "predicted_hours",
        F.col(AGENCY_CATEGORY).alias("actual_agency"),
        "predicted_agency",
        "confidence",
    )
    return catalog.replace_table(scores, table)


def _prepare_model_inputs(requests: DataFrame, rules: CategoryRules) -> DataFrame:
    input_columns = (
        REQUESTED_AT,
        "closed_date",
        "agency_responsible",
        *_GROUP_COLUMNS,
        routing.TEXT_COLUMN,
    )
    return rules.apply(get_latest_records(requests, *input_columns)).select(
        REQUEST_ID,
        *_GROUP_COLUMNS,
        routing.TEXT_COLUMN,
        AGENCY_CATEGORY,
        hours_to_close().alias("actual_hours"),
    )
