"""Helpers for building small test corpora. All generated text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support.compare import collect_rows

SYLLABLES = "ba be ko ku la li mo mu na ni pe po ra ri sa so ta tu vi ze".split()


class TextGenerator:
    """Random text generator that is deterministic for a given seed."""

    def __init__(self, seed: int = 0, syllables: Sequence[str] = SYLLABLES):
        self.chance = random.Random(seed)
        self._syllables = syllables

    def words(self, count: int) -> list[str]:
        rng = self.chance
        return [
            "".join(rng.choices(self._syllables, k=rng.randint(2, 4)))
            for _ in range(count)
        ]

    def text(self, n_words: int) -> str:
        return " ".join(self.words(n_words))

    def edited(self, text: str, n_edits: int) -> str:
        """Return the text with `n_edits` randomly chosen words replaced."""
        words = text.split(" ")
        for idx, word in zip(
            self.chance.sample(range(len(words)), n_edits), self.words(n_edits)
        ):
            words[idx] = word
        return " ".join(words)


def make_text_table(texts: Sequence[str | None], key: str = "doc_id") -> pa.Table:
    return pa.table(
        {key: pa.array(range(len(texts)), "int64"), "text": pa.array(texts, "string")}
    )


def documents(
    spark: SparkSession, texts: Sequence[str | None], key: str = "doc_id"
) -> DataFrame:
    """Create a three-partition DataFrame of the texts, with sequential ids starting at 0."""
    return spark.createDataFrame(make_text_table(texts, key)).repartition(3)


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list[dict]:
    return sorted(collect_rows(df), key=lambda row: row[key])


def read_sample_rows(sf_dir: str, table_name: str = "documents") -> list[dict]:
    table = pq.read_table(f"{sf_dir}/{table_name}.parquet")
    return table.sort_by(table.column_names[0]).to_pylist()


def reference_words(text: str | None) -> list[bytes]:
    """Lowercase A-Z and split on ASCII whitespace."""
    return (text or "").encode().lower().split()


def reference_shingles(words: Sequence, width: int = 5) -> list[tuple]:
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return [tuple(words[start : start + width]) for start in starts]
