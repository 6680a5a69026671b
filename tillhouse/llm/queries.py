"""Queries that run each operator on a directory of tables with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, crc32, sha2, transform

from tillhouse.files import size_in_bytes
from tillhouse.llm import (
    byte_bpe,
    decontamination,
    language,
    licences,
    line_dedup,
    main_text,
    near_dedup,
    passage_dedup,
    quality,
    secret_scan,
)

HOLDOUT_MODULUS = 5

_SMALL_FILE_BYTES = 128 << 20
_MIN_TASK_BYTES = 1 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `pages` or `benchmark` table from `data_dir`.

    A single small file is usually one row group, which Spark reads in one task. Text processing
    costs far more than shuffling so few rows, so such a file is repartitioned across the cores.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    df = spark.read.parquet(path)
    size = size_in_bytes(spark, path)
    num_partitions = min(spark.sparkContext.defaultParallelism, size // _MIN_TASK_BYTES)
    if num_partitions > 1 and size <= _SMALL_FILE_BYTES and len(df.inputFiles()) == 1:
        return df.repartition(num_partitions)
    return df


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licence notices in each document and the licence families they confirm."""
    docs = _read_texts(spark, data_dir)
    model = licences.train_licence_model(licences.build_training_samples(docs))
    return licences.scan_licences(docs, model).drop("text")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans and counts by kind, omitting the secret values.

    `spans` lists every match as `kind:start:end`; `base_sha256` hashes the fixed-pattern spans.
    """
    docs = _read_texts(spark, data_dir)
    model = secret_scan.train_secret_model(secret_scan.generate_training_samples(docs))
    fixed_kinds = [pattern.kind for pattern in secret_scan.FIXED_PATTERNS]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        formatted = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return concat_ws(",", formatted)

    return secret_scan.find_secrets(docs, model).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in fixed_kinds
        ),
        sha2(format_spans(filter_by_kind(*fixed_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        F.size(filter_by_kind(secret_scan.LONG_TOKEN_PATTERN.kind))
        .cast("long")
        .alias("n_random"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages with a model trained without the `held_out` rows."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % HOLDOUT_MODULUS == 0
    model = language.train_language_model(docs.where(~held_out))
    return language.identify_languages(docs.drop("lang"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    return passage_dedup.remove_repeated_passages(_read_texts(spark, data_dir)).select(
        "doc_id",
        (col("n_removed_words") > 0).alias("has_repeat"),
        "n_removed_words",
        "passages",
        "text",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and results under the base and standard policies."""
    result_df = quality.apply_policy(
        quality.compute_quality_metrics(_read_texts(spark, data_dir))
    ).drop("text")
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return result_df.select(
        *leading_cols,
        (~quality.BASE_POLICY.keeps()).alias("base_failed"),
        "kept",
        *result_df.drop(*leading_cols, "kept").columns,
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag contaminated documents and list the benchmark items they contain."""
    benchmark = read_table(spark, data_dir, "benchmark")
    leaks_df = decontamination.find_leaks(_read_texts(spark, data_dir), benchmark)
    return leaks_df.select("doc_id", "contaminated", "leaks")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines that already appear in an earlier document."""
    return line_dedup.delete_common_blocks(_read_texts(spark, data_dir))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return main_text.extract_main_text(pages).drop("html")


def token_digests(
    spark: SparkSession, data_dir: str, ranks: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    tokenizer = byte_bpe.ByteBpe.from_ranks(ranks)
    return byte_bpe.encode_and_decode(
        _read_texts(spark, data_dir), tokenizer, packed=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by at least 80% Jaccard similarity of their two-word shingles."""
    config = near_dedup.NearDedupConfig(shingle_words=2)
    return near_dedup.near_duplicate_groups(_read_texts(spark, data_dir), config)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
