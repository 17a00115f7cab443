"""Predefined jobs over a directory containing the ``documents``, ``labels``, ``benchmark`` and ``pages`` tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailtally.llm.boosting import Forest
from trailtally.llm.decontamination import build_contamination_report
from trailtally.llm.exact_dedup import find_exact_duplicates
from trailtally.llm.html_extraction import extract_main_text
from trailtally.llm.language_id import identify_language, train_language_filters
from trailtally.llm.line_dedup import remove_duplicate_lines
from trailtally.llm.lm_scoring import score_documents, train_language_model
from trailtally.llm.near_dedup import find_near_duplicates
from trailtally.llm.pieces import PieceVocabulary
from trailtally.llm.quality import quality_score, train_quality_classifier
from trailtally.llm.segmentation import sample_segmentations

QUALITY_THRESHOLD = 0.3
PIECE_MODEL = "piece_bpe_32k.model"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def held_out(num_folds: int, fold: int) -> Column:
    """Return whether a row's ``doc_id`` hashes to the holdout fold."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def train_quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> Forest:
    """Train the quality classifier on 80% of the ``labels`` table."""
    return train_quality_classifier(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out(5, 0))
    )


def load_piece_vocabulary(model_path: str | None = None) -> PieceVocabulary:
    """Load the SentencePiece model at ``model_path``, defaulting to ``PIECE_MODEL`` in ``$TOKENIZER_DIR``."""
    return PieceVocabulary.load(
        model_path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the documents."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out(3, 1)
    )
    language = identify_language(
        "text", train_language_filters(docs.filter("NOT held_out"))
    )
    return docs.select(
        "doc_id",
        "held_out",
        language["lang"].alias("lang_pred"),
        language["score"].alias("score"),
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log-probability under a language model trained on 90% of the documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scores = score_documents(docs, train_language_model(docs.filter(~held_out(10, 0))))
    return scores.select(
        "doc_id", held_out(10, 0).alias("held_out"), *scores.columns[1:]
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag scores at or above ``QUALITY_THRESHOLD``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    score = quality_score("text", train_quality_model(spark, docs, data_dir))
    scored = docs.select(
        "doc_id", held_out(5, 0).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace differences."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using 3-word shingles and a similarity threshold of 0.85."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.85
    )


def documents_without_repeated_lines(
    spark: SparkSession, data_dir: str, vectorised: bool = False
) -> DataFrame:
    """Return each document's text after removing lines with a similarity of at least 0.8 to an earlier line."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_duplicate_lines(docs, vectorised=vectorised)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item."""
    return build_contamination_report(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )


def sampled_pieces(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Sample two distinct segmentations of each document as SentencePiece ids."""
    return sample_segmentations(
        read_corpus_table(spark, data_dir, "documents"),
        load_piece_vocabulary(model_path),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))
