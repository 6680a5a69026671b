import pyarrow.parquet as pq

from tests.llm.corpus import TextGenerator, collect_sorted, make_text_table
from tillhouse.llm.queries import read_table


def has_shuffle(df) -> bool:
    return "Exchange" in df._jdf.queryExecution().executedPlan().toString()


def test_repartitions_only_single_file_tables(spark, tmp_path):
    body = TextGenerator().text(2000)
    table = make_text_table([f"{number} {body}" for number in range(200)])
    (tmp_path / "parts.parquet").mkdir()
    for name in (
        "single.parquet",
        "parts.parquet/0.parquet",
        "parts.parquet/1.parquet",
    ):
        pq.write_table(table, tmp_path / name, compression="none")

    single_file_df, multi_file_df = (
        read_table(spark, str(tmp_path), name) for name in ("single", "parts")
    )
    assert collect_sorted(single_file_df) == table.to_pylist()
    assert has_shuffle(single_file_df) == (spark.sparkContext.defaultParallelism > 1)
    assert not has_shuffle(multi_file_df)
