"""Five-stage pipeline that turns raw documents into a training mixture.

Each stage consumes the previous stage's output and returns the same columns. Results are
checkpointed as Parquet under ``spark.checkpoint.dir``, so executor loss never forces a completed
stage to be recomputed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.llm.decontamination import drop_contaminated
from tractwise.llm.line_dedup import dedup_lines
from tractwise.llm.mixing import fit_mixture
from tractwise.llm.near_duplicates import JaccardConfig, drop_near_duplicates
from tractwise.llm.quality_rules import drop_rejected
from tractwise.llm.queries import read
from tractwise.llm.tables import create_persistent_store, temporary


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the current quality policy, including null and empty texts."""
    return drop_rejected(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping one occurrence per group, and recompute ``n_chars``.

    Documents left blank by deduplication are dropped. Documents with no removed lines pass through
    unchanged, even if their text is null or empty.
    """
    deduped_df = dedup_lines(docs.select("doc_id", "text", F.struct("*").alias("row")))
    is_unchanged = F.size("removed_lines") == 0
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    retained_df = deduped_df.filter(is_unchanged | F.col("text").rlike(r"\S"))
    return retained_df.select(
        F.inline(F.array(F.when(is_unchanged, F.col("row")).otherwise(row)))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID per cluster at 80% shingle Jaccard similarity. Blank texts are kept."""
    return drop_near_duplicates(docs, JaccardConfig(percent=80))


def remove_benchmark_overlaps(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts never match."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to balance sources, languages and topics. Blank texts are never sampled."""
    return fit_mixture(docs).sample(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_overlaps),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table of a data directory.

    In every stage, extra columns pass through regardless of name, null IDs sort last, duplicate
    rows are kept or dropped together, and empty input produces empty output.
    """
    docs = read(spark, sf_dir, "documents")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with temporary(spark) as temp_store:
        for stage in intermediate_stages:
            docs = temp_store.store(stage(spark, docs, sf_dir))
        return create_persistent_store(spark).store(final_stage(spark, docs, sf_dir))
