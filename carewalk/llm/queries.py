"""Named queries, each applying one operator with its default settings to a whole table.

Each takes a Spark session and a directory containing `documents`, `pages`, `labels` and `benchmark`
as `<table>.parquet`. Long outputs are reported as SHA-256 digests to make runs easy to compare;
call the operators directly to get the texts, spans and token ids.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from carewalk.llm import bpe
from carewalk.llm.decontamination import find_contamination
from carewalk.llm.exact_dedup import find_exact_duplicates
from carewalk.llm.language import add_language, fit_language_model
from carewalk.llm.license_scan import scan_licenses
from carewalk.llm.masked_lm import fit_masked_model, score_documents
from carewalk.llm.quality import add_quality, fit_quality_model
from carewalk.llm.random_indexing import fit_word_vectors
from carewalk.llm.secret_scan import (
    BASE_PATTERNS,
    find_secrets,
    fit_secret_model,
    label_by_patterns,
)
from carewalk.llm.simhash import find_near_duplicates
from carewalk.llm.url_filter import fit_url_model, classify_urls, label_by_rules
from carewalk.llm.urls import Rule
from carewalk.sources.tables import table_path

URL_RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
TOKENIZER_FILE = "byte_bpe_50k.json"
# Dropping a good document costs more than keeping a poor one, so the threshold is below 0.5.
QUALITY_THRESHOLD = 0.3


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from `data_dir` without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, table))


def load_standard_tokenizer(folder: str | None = None) -> bpe.Tokenizer:
    """Load the 50k byte-level BPE tokenizer from `folder`, which defaults to $TOKENIZER_DIR."""
    return bpe.load_tokenizer(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by rule, or by a tree model trained on the rule-labelled pages."""
    pages_df = read(spark, data_dir, "pages")
    model = fit_url_model(label_by_rules(pages_df, URL_RULES))
    classified_df = classify_urls(pages_df, model, URL_RULES)
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a masked language model trained on the whole corpus."""
    docs = read(spark, data_dir, "documents")
    return score_documents(docs, fit_masked_model(docs))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each document's credentials using the base patterns and formats learned from them."""
    docs = read(spark, data_dir, "documents")
    findings_df = find_secrets(docs, fit_secret_model(label_by_patterns(docs)))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column | str) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(spans, ",")

    return findings_df.select(
        "doc_id",
        *(
            _long_size(filter_by_kind(kind)).alias(f"n_{kind}")
            for kind in BASE_PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*BASE_PATTERNS)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and mark the document to keep in each group."""
    return find_exact_duplicates(read(spark, data_dir, "documents"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    tokens_df = bpe.round_trip(
        read(spark, data_dir, "documents"), load_standard_tokenizer()
    )
    return tokens_df.select("doc_id", *round_trip_digests())


def round_trip_digests() -> list[Column]:
    """Return the token count and digest columns that summarise `bpe.round_trip` output."""
    return [
        _long_size("token_ids").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out 20% of labels."""
    docs = read(spark, data_dir, "documents")
    is_held_out = _fold_id(5) == 0
    labels_df = read(spark, data_dir, "labels").filter(~is_held_out)
    model = fit_quality_model(docs, labels_df, fit_word_vectors(docs))
    return add_quality(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("quality_score").alias("score"),
        (col("quality_score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap benchmark items, and flag contamination."""
    docs = read(spark, data_dir, "documents")
    benchmark_df = read(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        _long_size("item_ids").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate component."""
    hex_fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return find_near_duplicates(read(spark, data_dir, "documents")).withColumn(
        "fingerprint", hex_fingerprint
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and its probability, holding out 25% of labels."""
    docs = read(spark, data_dir, "documents")
    is_held_out = _fold_id(4) == 2
    return add_language(docs, fit_language_model(docs.filter(~is_held_out))).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
        col("lang_rejected").alias("rejected"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document names or quotes, and its highest containment score."""

    def format_labels(labels: Column | str) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return scan_licenses(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        _long_size("places").alias("n_base"),
        array_min("places.word").alias("first_word"),
        array_max("places.word").alias("last_word"),
        format_labels("places.label").alias("base_labels"),
        format_labels(concat("places.label", "matches.label")).alias("labels"),
        coalesce(array_max("matches.containment"), lit(0.0)).alias("score"),
    )


def _fold_id(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def _long_size(array: Column | str) -> Column:
    return size(array).cast("long")
