"""Pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory, which
contains `documents`, `labels` and `benchmark`. Every stage but the last preserves its input
columns, whatever their names, and every stage returns no rows for empty input. See each stage's
operator for how nulls, long texts, ties and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import as_column, find_field
from tillroll.llm.batches import unique_column_name
from tillroll.llm.decontamination import drop_contaminated
from tillroll.llm.packing import pack_documents
from tillroll.llm.simhash import drop_near_duplicates
from tillroll.llm.substrings import remove_repeated_passages
from tillroll.llm.tokenizer import Tokenizer
from tillroll.llm.toxicity import drop_toxic, train_toxicity_model
from tillroll.sources.scratch import leaves_only_result, materialise
from tillroll.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it flags."""
    return drop_toxic(
        docs, train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash cluster (3-word shingles, Hamming distance <= 3)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove 50-word passages that occur in an earlier document, and drop documents this empties.

    `n_chars` is recomputed for documents whose text changed.
    """
    # Temporarily rename input columns that collide with the operator's count columns.
    temp_names = {
        n: unique_column_name(docs, n)
        for n in docs.columns
        if n.lower() in ("n_words", "n_removed")
    }
    deduped_df = remove_repeated_passages(
        docs.withColumnsRenamed(temp_names), window=50
    )
    has_removals = F.col("n_removed") > 0
    if find_field(docs, "n_chars"):
        n_chars = F.when(has_removals, F.length("text")).otherwise(F.col("n_chars"))
        deduped_df = deduped_df.withColumn("n_chars", n_chars)
    filtered_df = deduped_df.filter(
        ~has_removals | (F.col("n_removed") < F.col("n_words"))
    )
    return filtered_df.select(
        *(as_column(temp_names.get(name, name)).alias(name) for name in docs.columns)
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain part of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences of 512 to 8,192 tokens; return one row per document chunk."""
    return pack_documents(docs, Tokenizer.load())


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("repeated_passages", remove_repeats),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


@leaves_only_result
def _apply_stages(docs: DataFrame, sf_dir: str) -> DataFrame:
    for _, stage in STAGES:
        docs = materialise(stage(docs.sparkSession, docs, sf_dir))
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materialising each output as Parquet for the next stage."""
    return _apply_stages(read_table(spark, sf_dir, "documents"), sf_dir)
