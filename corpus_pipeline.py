"""From raw documents to token ids: filter by language, deduplicate, decontaminate and encode.

Each stage takes a SparkSession, the previous stage's output and the input table directory.
All stages except the last preserve their input columns, regardless of column names. Empty input
produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

With `--work-dir FOLDER`, each stage's output is persisted and an interrupted run resumes from
its last completed stage.
"""

import argparse
import logging
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, struct, when

from carewalk import scratch
from carewalk.llm import bpe
from carewalk.llm.batches import temp_column_name
from carewalk.llm.decontamination import find_contamination
from carewalk.llm.exact_dedup import drop_copies
from carewalk.llm.language import add_language, fit_language_model
from carewalk.llm.queries import read, round_trip_digests, load_standard_tokenizer
from carewalk.llm.simhash import drop_near_copies
from carewalk.session import cluster_session, tune_shuffle_partitions
from carewalk.sources import files
from carewalk.sources.tables import table_path, write_new_table

logger = logging.getLogger("carewalk.llm")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose language cannot be confidently identified.

    The model is trained on rows with a `lang` label and applied to all rows, labelled or not.
    """
    predictions = add_language(
        _select_text_and_row_struct(docs), fit_language_model(docs)
    )
    return predictions.filter("NOT lang_rejected").select("original.*")


def keep_one_per_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ at most in whitespace, keeping the longest, then the first."""
    return drop_copies(docs)


def keep_one_per_near_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (SimHash Hamming distance <= 3), keeping each cluster's smallest id."""
    return drop_near_copies(docs, shingle_words=3, max_distance=3)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and strip benchmark passages from those below the threshold.

    Documents with no matching passage are unchanged. `n_chars` is recomputed for modified ones.
    """
    annotated = find_contamination(
        _select_text_and_row_struct(docs), read(spark, sf_dir, "benchmark")
    )
    clean_text_col = temp_column_name()
    filtered = annotated.filter("NOT contaminated").select(
        "original.*", when(col("n_hit") > 0, col("clean_text")).alias(clean_text_col)
    )
    updates = {"text": col(clean_text_col), "n_chars": length(clean_text_col)}
    return filtered.withColumns(
        {
            name: coalesce(expr, name)
            for name, expr in updates.items()
            if name in docs.columns
        }
    ).drop(clean_text_col)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's `token_ids`, token count, and digests of the ids and decoded text."""
    tokens = bpe.round_trip(docs, load_standard_tokenizer())
    return tokens.select("doc_id", *round_trip_digests(), "token_ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_per_text),
    ("simhash_near_dedup", keep_one_per_near_group),
    ("decontamination", remove_benchmark_text),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read(spark, sf_dir, "documents")
    output = None
    for name, stage in STAGES:
        previous_output = output
        output = scratch.materialize_and_clean_up(
            spark, partial(stage, spark, docs, sf_dir)
        )
        if previous_output:
            previous_output.drop()
        docs = output.rows
        logger.info("%s: %d documents", name, output.count)
    return docs


def run_resumably(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Like `run`, but persist stage outputs in the shared `work_dir` and skip completed stages.

    A stage is complete once a manifest next to its table records the table name and row count.
    Manifests are keyed by the stage's input version, so changing the input files forces a rerun.
    `work_dir` is never cleaned up. Use a new one after changing the code or the tokenizer.
    """
    docs = read(spark, sf_dir, "documents")
    input_files = docs.inputFiles() + read(spark, sf_dir, "benchmark").inputFiles()
    version = files.fingerprint(spark, input_files)
    for name, stage in STAGES:
        manifest_path = f"{work_dir}/{name}-of-{version}.json"
        if not (manifest := files.read_record(spark, manifest_path)):
            table_name = f"{name}-{uuid.uuid4().hex[:12]}"
            with scratch.scope(spark):
                output = write_new_table(
                    stage(spark, docs, sf_dir), f"{work_dir}/{table_name}", {}
                )
            manifest = {"table": table_name, "documents": output.count}
            files.write_record(spark, manifest_path, manifest)
        version = manifest["table"]
        docs = spark.read.parquet(f"{work_dir}/{version}")
        logger.info("%s: %d documents", name, manifest["documents"])
    return docs


def _select_text_and_row_struct(docs: DataFrame) -> DataFrame:
    """Select `text` and the full row as a struct, so added columns cannot overwrite input ones."""
    return docs.select(struct("*").alias("original"), "text")


def main() -> None:
    """Run the pipeline in the session configured by `spark-submit`."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    parser.add_argument(
        "--work-dir", help="a shared folder that keeps the stages, to resume from"
    )
    args = parser.parse_args()
    job = partial(run_resumably, work_dir=args.work_dir) if args.work_dir else run
    logging.basicConfig(format="%(asctime)s %(message)s")
    logger.setLevel(logging.INFO)
    with cluster_session("corpus pipeline") as spark, scratch.scope(spark):
        tune_shuffle_partitions(
            spark, files.size(spark, table_path(args.tables, "documents"))
        )
        job(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
