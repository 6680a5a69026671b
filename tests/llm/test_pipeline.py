import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpus import TextGenerator, collect_sorted, make_text_table
from tests.support.compare import collect_tuples
from tillhouse.llm.byte_bpe import ByteBpe


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    generator = TextGenerator()
    first, second, footer, benchmark_item = (
        generator.text(size) for size in (200, 90, 9, 30)
    )
    texts = [
        f"{footer}\ntoo short",
        f"{first}\n{footer}",
        f"{second}\n{footer}",
        f"{first}\n{footer}",
        generator.edited(first, 1),
        f"{generator.text(40)} {benchmark_item}",
    ]
    docs = make_text_table(texts).append_column(
        "n_chars", pc.utf8_length(pa.array(texts))
    )
    pq.write_table(docs, tmp_path / "documents.parquet")
    pq.write_table(
        make_text_table([benchmark_item], "item_id"), tmp_path / "benchmark.parquet"
    )

    rows = collect_sorted(corpus_pipeline.run(spark, str(tmp_path)))
    decoded = ByteBpe.from_ranks().decode(pa.array([row["token_ids"] for row in rows]))
    assert [(row["doc_id"], row["decodes_to_text"]) for row in rows] == [
        (1, True),
        (2, True),
    ]
    assert decoded.to_pylist() == [texts[1].encode(), second.encode()]

    deduped_df = corpus_pipeline.delete_repeated_lines(
        spark, spark.createDataFrame(docs[1:4]), ""
    )
    assert collect_tuples(deduped_df, "doc_id", "n_chars") == [
        (1, len(texts[1])),
        (2, len(second)),
    ]
