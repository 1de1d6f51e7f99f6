"""Queries that run the LLM operators on a data directory, as functions of `(spark, data_dir)`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.alignment import AlignmentSide, align_tokens, count_links, score_links
from tillroll.llm.bpe import BytePairEncoding, round_trip
from tillroll.llm.chat import format_conversations
from tillroll.llm.decontamination import find_contamination
from tillroll.llm.importance import resample, train_importance_model
from tillroll.llm.kneser_ney import score_texts, train_language_model
from tillroll.llm.packing import pack_documents
from tillroll.llm.sampling import sample_labelled_texts
from tillroll.llm.sentence_pieces import SentencePieces
from tillroll.llm.simhash import find_near_duplicate_groups
from tillroll.llm.spelling import group_spellings, extract_words
from tillroll.llm.substrings import remove_repeated_passages
from tillroll.llm.token_files import write_token_files
from tillroll.llm.tokenizer import Tokenizer
from tillroll.llm.top_k import top_k_inner_product
from tillroll.llm.toxicity import THRESHOLD, score_toxicity, train_toxicity_model
from tillroll.sources.scratch import Scratch, materialise, new_scratch_path
from tillroll.sources.tables import read_table


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as a transcript, with the spans used as training targets."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def packed_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as matrices with 2,048 token ids per row, and return the row index."""
    output_dir = new_scratch_path(spark, "tokens")
    return write_token_files(_read_texts(spark, data_dir), output_dir, Tokenizer.load())


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every 20th vector's top 20 neighbours by inner product, with vectors quantised to 1/64."""

    def quantise(component: Column) -> Column:
        value = component.cast("double")
        return F.when(F.abs(value) < float("inf"), F.floor(64 * value))

    vectors_df = read_table(spark, data_dir, "embeddings").select(
        "vec_id", F.transform("embedding", quantise).alias("embedding")
    )
    return top_k_inner_product(
        vectors_df.filter(F.col("vec_id") % 20 == 0), vectors_df, k=20
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and near-duplicate group (Hamming distance <= 3)."""
    groups_df = find_near_duplicate_groups(
        _read_texts(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def sequence_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's placement in training sequences of 512 to 8,192 tokens."""
    return pack_documents(_read_texts(spark, data_dir), Tokenizer.load())


def quality_sample(
    spark: SparkSession, data_dir: str, max_labelled: int = 100_000
) -> DataFrame:
    """Select 80% of the documents by similarity to up to `max_labelled` high-quality documents."""
    docs_df = _read_texts(spark, data_dir)
    high_quality_df = read_table(spark, data_dir, "labels").filter("quality = 1")
    with Scratch(spark) as scratch:
        target_df = sample_labelled_texts(
            docs_df, high_quality_df, "quality", max_labelled, scratch
        )
        model = train_importance_model(docs_df, target_df)
    return resample(docs_df, model, keep=0.8)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word spans seen in earlier documents; return word counts and a hash of the rest."""
    deduplicated_df = remove_repeated_passages(_read_texts(spark, data_dir), window=50)
    normalised_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain part of a benchmark item, verbatim or with substituted values."""
    return find_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on two thirds of the documents."""
    docs_df = _read_texts(spark, data_dir)
    is_held_out = _assign_fold(3) == 1
    model = train_toxicity_model(
        docs_df, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return score_toxicity(docs_df, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under a trigram model trained on 90% of the documents."""
    docs_df = _read_texts(spark, data_dir)
    is_held_out = _assign_fold(10) == 0
    model = train_language_model(
        docs_df.filter(~is_held_out), new_scratch_path(spark, "model"), order=3
    )
    return score_texts(docs_df, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each sufficiently long word to the much more frequent word it may be a misspelling of."""
    return group_spellings(extract_words(_read_texts(spark, data_dir)))


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score links by frequency."""
    sides = AlignmentSide(BytePairEncoding.load(), prefix=" "), AlignmentSide(
        SentencePieces.load()
    )
    size_columns = {
        "n_a": "a_ids",
        "n_b": "b_ids",
        "n_groups": "a_group_ends",
        "n_links": "links",
    }
    required_columns = [*size_columns.values(), "groups"]
    summary_df = align_tokens(
        _read_texts(spark, data_dir), *sides, columns=required_columns
    ).select(
        "doc_id",
        *(
            F.size(column).cast("long").alias(name)
            for name, column in size_columns.items()
        ),
        F.when(F.col("groups") != "", F.sha2("groups", 256))
        .otherwise("")
        .alias("groups_sha256"),
        "links",
    )
    with Scratch(spark) as scratch:
        aligned_df = scratch.keep(summary_df)
        scored_df = score_links(aligned_df, count_links(aligned_df))
        return materialise(
            scored_df.select(
                "doc_id", *size_columns, "n_best", "count_sum", "groups_sha256"
            )
        )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with hashes of the token ids and the decoded text."""
    return round_trip(_read_texts(spark, data_dir), BytePairEncoding.load()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
