"""Size-limited samples of labelled documents for model training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import as_id_column, as_text_column
from tillroll.sources.scratch import Scratch


def sample_labelled_texts(
    docs_df: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_labelled: int,
    scratch: Scratch,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `text` and a boolean `label` for the `max_labelled` labelled ids with the lowest hashes.

    A label is true if it equals 1. Null ids and labels are ignored, and conflicting labels for an
    id resolve to true. The size limit lets the labels be broadcast, which avoids shuffling texts.
    """
    valid_labels_df = labels.select(
        as_id_column(id_column), (as_id_column(label_column) == 1).alias("label")
    ).dropna()
    unique_labels_df = valid_labels_df.groupBy("doc_id").agg(
        F.max("label").alias("label")
    )
    sample_df = scratch.keep(
        unique_labels_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    )
    texts_df = docs_df.select(as_id_column(id_column), as_text_column(text_column))
    return texts_df.join(F.broadcast(sample_df), "doc_id")
