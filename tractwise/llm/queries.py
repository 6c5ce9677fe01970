"""Queries that run each operator on the full tables in a data folder. All take ``(spark, data_dir)``.

The folder contains ``documents``, ``labels``, ``benchmark`` and ``conversations`` as
``<name>.parquet``. Queries expressible in SQL have a DuckDB reference query next to this file.
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.llm import quality_rules
from tractwise.llm.chat import (
    ChatTemplate,
    format_conversations,
    extract_loss_span_texts,
)
from tractwise.llm.decontamination import flag_contaminated
from tractwise.llm.language_model import fit_language_model
from tractwise.llm.line_dedup import dedup_lines
from tractwise.llm.mixing import fit_mixture
from tractwise.llm.near_duplicates import find_near_duplicates
from tractwise.llm.quality_model import fit_quality_model
from tractwise.llm.surrogates import replace_personal_data
from tractwise.llm.tables import create_persistent_store
from tractwise.llm.toxicity import fit_toxicity_model

# The Spark config that holds the secret key for surrogates. The default key is public and offers no
# protection against someone who can guess an entity, so use it only for testing.
KEY_SETTING = "spark.tractwise.surrogates.secret"
TRIAL_KEY = "trial"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data folder."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def get_query_sql(name: str) -> str:
    """Return the reference SQL for the named query."""
    return Path(__file__).with_name(f"{name}.sql").read_text("utf-8")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the one to keep."""
    return find_near_duplicates(read(spark, data_dir, "documents")).drop("text_hash")


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the personal data and secrets in each text with surrogates."""
    secret_key = spark.conf.get(KEY_SETTING, TRIAL_KEY)
    return replace_personal_data(read(spark, data_dir, "documents"), secret_key).select(
        "doc_id",
        "text",
        F.size("surrogates").cast("long").alias("n_replaced"),
        F.array_join(F.sort_array(F.array_distinct("surrogates.kind")), ",").alias(
            "kinds"
        ),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on two thirds of the labels."""
    docs = read(spark, data_dir, "documents")
    held_out = _in_fold(3, 1)
    model = fit_quality_model(
        docs, _read_labels(spark, data_dir, "quality").filter(~held_out)
    )
    return _select_predictions(model.score(docs), held_out)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines in the corpus."""
    return dedup_lines(read(spark, data_dir, "documents")).select(
        "doc_id", "text", F.size("removed_lines").cast("long").alias("n_removed_lines")
    )


def chat_digests(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format conversations, then hash the turns and loss-span text parsed from the output."""
    loss_text = F.array_join(
        extract_loss_span_texts(F.col("text"), F.col("loss_spans"), template), ""
    )
    parsed_df = format_conversations(turns, template).select(
        "conv_id",
        "text",
        template.parse(F.col("text")).alias("turns"),
        loss_text.alias("trained"),
    )
    serialized_turns = F.expr(
        r"transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n'))"
    )
    return parsed_df.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(serialized_turns, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on four fifths of the labels."""
    docs = read(spark, data_dir, "documents")
    held_out = _in_fold(5, 0)
    model = fit_toxicity_model(
        docs, _read_labels(spark, data_dir, "toxic").filter(~held_out)
    )
    return _select_predictions(model.score(docs), held_out)


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist the quality metrics and evaluate them against the base and current policies."""
    metrics_df = create_persistent_store(spark).store(
        quality_rules.build_quality_metrics(read(spark, data_dir, "documents"))
    )
    return quality_rules.apply_policy(metrics_df).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (quality_rules.BASE_POLICY.failures() != 0).alias("base_failed"),
        "kept",
        "failed_bits",
        "policy_version",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on nine tenths of the corpus."""
    docs = read(spark, data_dir, "documents")
    held_out = _in_fold(10, 0)
    model = fit_language_model(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.totals.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document, with counts of matched items and words."""
    docs, benchmark = (
        read(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark).select(
        "doc_id",
        "contaminated",
        F.size("item_ids").cast("long").alias("n_items"),
        "matched_words",
    )


def mixture_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability in a balanced mixture and whether it was selected."""
    docs = read(spark, data_dir, "documents")
    sampled_df = fit_mixture(docs).draw(docs)
    return sampled_df.select(
        "doc_id", "source", "lang", "topic", "n_tokens", "probability", "selected"
    )


def _in_fold(num_folds: int, fold: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    return read(spark, data_dir, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )


def _select_predictions(scored_df: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", predicted)
