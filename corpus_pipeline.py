"""Convert raw documents to token ids: filter by quality, deduplicate, decontaminate and encode.

Each stage takes ``(spark, docs, sf_dir)``. Its output is materialized as Parquet and read by the next stage, so losing
an executor only reruns tasks of the current stage. All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailtally.llm.decontamination import (
    find_benchmark_matches,
    expand_with_long_lines,
)
from trailtally.llm.line_dedup import remove_duplicate_lines
from trailtally.llm.near_dedup import find_near_duplicates
from trailtally.llm.quality import quality_score
from trailtally.llm.queries import (
    QUALITY_THRESHOLD,
    load_piece_vocabulary,
    train_quality_model,
    read_corpus_table,
)
from trailtally.llm.segmentation import sample_segmentations
from trailtally.operators.skew import lookup_join
from trailtally.workspace import staged


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality score. Null text is scored as empty; if there are no labels, all rows are kept."""
    return docs.filter(
        quality_score("text", train_quality_model(spark, docs, sf_dir))
        >= QUALITY_THRESHOLD
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first occurrence of each line, update ``n_chars``, and drop documents that become blank.

    Documents with no lines removed are kept unchanged, even if their text is null or blank.
    """
    count_column = max(docs.columns, key=len) + "_removed"
    has_removed_lines = F.col(f"`{count_column}`") > 0
    deduped_df = remove_duplicate_lines(docs, count_column=count_column).filter(
        ~has_removed_lines | F.col("text").rlike(r"\S")
    )
    if "n_chars" in docs.columns:
        deduped_df = deduped_df.withColumn(
            "n_chars",
            F.when(has_removed_lines, F.length("text")).otherwise(F.col("n_chars")),
        )
    return deduped_df.drop(count_column)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ``doc_id`` in each near-duplicate cluster. Null and blank texts are unclustered and kept."""
    return _exclude_documents(
        docs, staged(find_near_duplicates(docs).filter(~F.col("kept")).select("doc_id"))
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item from ``sf_dir``. Null and blank texts never match.

    Line deduplication can leave only part of a quoted item, so each long line of an item is also matched separately.
    """
    benchmark_df = expand_with_long_lines(read_corpus_table(spark, sf_dir, "benchmark"))
    return _exclude_documents(
        docs, find_benchmark_matches(docs, benchmark_df).select("doc_id")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample two segmentations per document and verify that they round-trip. Null text produces no token ids."""
    return sample_segmentations(docs, load_piece_vocabulary())


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    for _, stage in filter_stages:
        docs = staged(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def _exclude_documents(docs: DataFrame, excluded_ids_df: DataFrame) -> DataFrame:
    """Anti-join ``docs`` on ``doc_id``. Rows sharing an id are dropped or kept together; null ids are kept."""
    packed_df = docs.select(F.col("doc_id").cast("long"), F.struct("*").alias("row"))
    return lookup_join(packed_df, excluded_ids_df, "doc_id", "left_anti").select(
        "row.*"
    )
