"""Convert raw documents to token ids: filter, deduplicate, decontaminate and tokenize.

    spark-submit corpus_pipeline.py FOLDER OUTPUT

Each stage takes a SparkSession, the previous stage's output and the input table directory.
All but the last preserve their input columns. The operators only read `doc_id` and `text`, so
other columns may contain nulls and have any name. Empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from tillhouse.llm import byte_bpe, decontamination, line_dedup, near_dedup, quality
from tillhouse.llm.frames import stored, sanitise_text
from tillhouse.llm.queries import read_table
from tillhouse.scratch import Scratch
from tillhouse.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the standard quality policy, including null and empty texts."""
    metrics_df = quality.compute_quality_metrics(_pack_columns(docs))
    return _unpack_columns(metrics_df.where(quality.STANDARD_POLICY.keeps()))


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Delete blocks of lines that appear in an earlier document, and update `n_chars`.

    Fully deleted documents are dropped. Those with no deletions, including nulls, are unchanged.
    """
    is_unchanged = col("n_deleted_lines") == 0
    deduped_df = line_dedup.delete_common_blocks(_pack_columns(docs)).where(
        is_unchanged | (col("text") != "")
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        length = when(is_unchanged, col("rest.n_chars")).otherwise(length)
        deduped_df = deduped_df.withColumn(
            "rest", col("rest").withField("n_chars", length)
        )
    return _unpack_columns(deduped_df)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the earliest document per near-duplicate group (five-word shingle Jaccard >= 0.8).

    Texts with no words and rows with a null id never match. Identical rows are kept once.
    """
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a `benchmark` item. Null and empty texts are kept."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    flagged_df = decontamination.find_leaks(_pack_columns(docs), benchmark_df)
    return _unpack_columns(flagged_df.where("NOT contaminated"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `token_ids` (empty for null text) and whether they decode to the text."""
    tokenizer = byte_bpe.ByteBpe.from_ranks()
    encoded_df = byte_bpe.encode_and_decode(docs.select("doc_id", "text"), tokenizer)
    round_trips = col("decoded") == sanitise_text().cast("binary")
    return encoded_df.select(
        "doc_id", "n_tokens", "token_ids", round_trips.alias("decodes_to_text")
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", delete_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the `documents` table.

    Each stage's output is materialised to shared storage and deleted once the next is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    scratch = Scratch(spark)
    for _, stage in STAGES:
        with scratch:
            scratch = Scratch(spark)
            docs = stored(scratch, stage(spark, docs, sf_dir))
    return docs


def _pack_columns(docs: DataFrame) -> DataFrame:
    """Pack passthrough columns into a struct so that operator output cannot overwrite them."""
    return docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("rest")
    )


def _unpack_columns(packed_df: DataFrame) -> DataFrame:
    row = col("rest").withField("text", col("text"))
    return packed_df.select(row.alias("row")).select("row.*")


def main() -> None:
    parser = ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument("folder", help="holds documents.parquet and benchmark.parquet")
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session(), args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
