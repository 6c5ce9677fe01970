"""Predict the responsible agency category from a request's free text.

Uses naive Bayes on hashed tokens from the full text: training is a single aggregation, model size
is independent of the vocabulary, and scoring needs no shuffle.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.schema import AGENCY_CATEGORY

TEXT_COLUMN = "service_details"
_WORD_PATTERN = r"[\p{L}\p{N}]+"
_HASH_BUCKETS = 1 << 15
# Most buckets are empty, so the default smoothing of 1 would dominate a rare agency's word counts.
_SMOOTHING = 0.01


def fit(requests: DataFrame) -> PipelineModel | None:
    """Fit a text classifier for ``agency_categories``. Return None if ``requests`` is empty."""
    if requests.isEmpty():
        return None
    stages = [
        StringIndexer(inputCol=AGENCY_CATEGORY, outputCol="label"),
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=_HASH_BUCKETS,
            binary=True,
        ),
        NaiveBayes(smoothing=_SMOOTHING),
    ]
    return Pipeline(stages=stages).fit(
        _tokenize(requests.select(TEXT_COLUMN, AGENCY_CATEGORY))
    )


def predict(requests: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``predicted_agency``, its ``confidence``, and the majority-class ``baseline_agency``."""
    if model is None:
        null_string = F.lit(None).cast("string")
        scored = requests
        agency = null_string
        confidence = null_string.cast("double")
        majority_class = null_string
    else:
        indexer, hasher, classifier = model.stages
        scored = classifier.transform(hasher.transform(_tokenize(requests)))
        agency = F.lit(list(indexer.labels))[F.col("prediction").cast("int")]
        confidence = F.array_max(vector_to_array(F.col("probability")))
        majority_class = F.lit(indexer.labels[0])
    return scored.select(
        *requests.columns,
        agency.alias("predicted_agency"),
        confidence.alias("confidence"),
        majority_class.alias("baseline_agency"),
    )


def compute_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the routing accuracy of the model and the baseline."""
    actual = F.col(AGENCY_CATEGORY)
    return predictions.agg(
        F.count("*").alias("scored"),
        F.avg((F.col("predicted_agency") == actual).cast("int")).alias(
            "model_accuracy"
        ),
        F.avg((F.col("baseline_agency") == actual).cast("int")).alias(
            "baseline_accuracy"
        ),
    )


def _tokenize(requests: DataFrame) -> DataFrame:
    text = F.lower(F.coalesce(TEXT_COLUMN, F.lit("")))
    return requests.withColumn(
        "words", F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)
    )
