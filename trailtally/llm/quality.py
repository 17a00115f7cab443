"""A document quality classifier using gradient-boosted trees over text statistics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailtally.llm.boosting import BoostingConfig, Forest
from trailtally.llm.rows import limit_arrow_batch_size
from trailtally.llm.text_statistics import compute_text_statistics
from trailtally.llm.texts import iter_block_slices

MAX_TRAINING_ROWS = 100_000


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    config: BoostingConfig = BoostingConfig(),
) -> Forest:
    """Train a classifier to predict ``labels.quality`` (1: high, 0: low) from ``docs.text``, joined on ``doc_id``.

    At most ``max_training_rows`` labels are sampled by id hash, which bounds both the broadcast join and the features
    collected to the driver. Null ids and labels are dropped, rows are deduplicated, and conflicting labels resolve
    to the lower value. If there are no labelled documents, the model scores every text 0.5.
    """
    sort_keys = [F.xxhash64("doc_id"), "doc_id"]
    sampled_labels = (
        labels.select(
            "doc_id", (F.col("quality").cast("int") > 0).cast("double").alias("label")
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .orderBy(*sort_keys)
        .limit(max_training_rows)
    )

    @F.arrow_udf("array<double>")
    def compute_features(texts: pa.Array) -> pa.Array:
        return pa.array(list(_extract_features(texts)), pa.list_(pa.float64()))

    examples = (
        limit_arrow_batch_size(docs.select("doc_id", "text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("doc_id", "label", compute_features("text").alias("features"))
        .groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    n_features = len(compute_text_statistics(pa.array([""])))
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, n_features)
    )
    return config.fit(features, examples["label"].to_numpy())


def quality_score(text: Column | str, model: Forest) -> Column:
    """Return the probability that a text is high quality. Texts are never truncated, and null is scored as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(_extract_features(texts)))

    return score(text)


def _extract_features(texts: pa.Array) -> np.ndarray:
    return np.vstack(
        [
            np.column_stack(list(compute_text_statistics(texts[block_slice]).values()))
            for block_slice in iter_block_slices(texts)
        ]
    )
