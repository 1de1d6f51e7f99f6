"""Tests that operators that write files or tables are idempotent under task retries."""

from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context

import numpy as np
from pyspark import TaskContext

from tests.llm.corpus import create_docs_df, edge_case_rows, random_text
from tests.support import rows_of
from tillroll.llm.kneser_ney import score_texts, train_language_model
from tillroll.llm.substrings import remove_repeated_passages
from tillroll.llm.token_files import write_token_files
from tillroll.llm.tokenizer import Tokenizer
from tillroll.session import build_session


def run_operators(docs, folder):
    index = write_token_files(
        docs, f"{folder}/tokens", Tokenizer.load(), 64, shard_tokens=4096
    )
    sequences = sorted(
        np.load(f"{folder}/tokens/{row.shard}.input_ids.npy")[row.row].tolist()
        for row in index.collect()
    )
    model = train_language_model(docs, f"{folder}/model", order=2)
    scores = rows_of(score_texts(docs, model).select("doc_id", "n_known", "score"))
    removed_counts = rows_of(
        remove_repeated_passages(docs).select("doc_id", "n_removed")
    )
    return sequences, scores, removed_counts


def steady_and_retried_results(folder):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure that is made up for the test")

    spark_conf = {
        "spark.checkpoint.dir": f"{folder}/shared",
        "spark.sql.shuffle.partitions": "2",
        "spark.ui.showConsoleProgress": "false",
    }
    with build_session("local[3,2]", spark_conf) as spark:
        spark.sparkContext.setLogLevel("OFF")
        rows = [
            (n, f"{random_text(n, 30)} {random_text(n % 7, 60)}") for n in range(60)
        ] + edge_case_rows()
        docs = create_docs_df(spark, rows).select("doc_id", "text")
        flaky_docs = docs.mapInArrow(fail_first_attempt, docs.schema)
        return run_operators(docs, f"{folder}/steady"), run_operators(
            flaky_docs, f"{folder}/retried"
        )


def test_results_are_unchanged_when_every_input_task_is_retried(tmp_path):
    # Enabling task retries requires a separate Spark session, so run in a subprocess.
    with ProcessPoolExecutor(1, mp_context=get_context("spawn")) as pool:
        baseline, retried = pool.submit(
            steady_and_retried_results, str(tmp_path)
        ).result()
    assert retried == baseline
    assert sum(n_removed for _, n_removed in baseline[2]) >= 53 * 60
