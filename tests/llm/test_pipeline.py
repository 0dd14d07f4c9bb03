import pytest

import corpus_pipeline
from riskweave.llm.corpus import stored
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, edited, random_text, table
from tests.llm.test_packing import count_sequences, reference_pieces

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = random_text(99, 30)


def write_tables(spark, data_dir, rows, items=(BENCHMARK_ITEM,)):
    document_rows = [
        (doc_id, text, "made up", None, text and len(text) or 0)
        for doc_id, text in rows
    ]
    table(spark, document_rows, DOCUMENT_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    benchmark_df = table(spark, enumerate(items, 1), "item_id long, text string")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    footer = random_text(50, 12)
    rows = [
        (10, f"{random_text(10, 300)}\n{footer}"),
        (11, f"{random_text(11, 80)}\n{edited(footer, 1, 1)}"),
        (12, "这是一个测试"),
        (13, f"{random_text(10, 300)}\n{footer}"),
        (14, edited(random_text(10, 300), 2, 3)),
        (15, f"{random_text(15, 200)} {BENCHMARK_ITEM} {random_text(16, 200)}"),
    ]
    data_dir = write_tables(spark, tmp_path, rows)
    docs_df = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    doc_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stored(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes
        doc_ids_by_stage.append(sorted(row.doc_id for row in docs_df.collect()))
    assert doc_ids_by_stage == [
        [10, 11, 13, 14, 15],
        [10, 11, 14, 15],
        [10, 11, 15],
        [10, 11],
    ]

    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    expected = reference_pieces([rows[0], (11, random_text(11, 80))])
    assert to_multiset(
        packed_df, "doc_id", "piece", "start", "length", "ids"
    ) == to_multiset(expected)
    assert count_sequences(packed_df.collect()) <= 2


def test_detects_contamination_after_line_deduplication(spark, tmp_path):
    long_lines = [random_text(60, 20), random_text(61, 10), random_text(62, 6)]
    short_lines = [random_text(n, 8) for n in range(70, 74)]
    items = ["\n".join(long_lines), "\n\n".join(short_lines)]
    rows = [(1, f"{random_text(1, 50)}\n{short_lines[2]}")]
    for n, item in enumerate([items[0], *items], 2):
        rows.append((n, f"{random_text(n, 50)} {item} {random_text(n + 10, 50)}"))
    data_dir = write_tables(spark, tmp_path, rows, [*items, None, "\n"])
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    docs_df = stored(corpus_pipeline.remove_repeated_lines(spark, docs_df, data_dir))
    texts = {row.doc_id: row.text for row in docs_df.collect()}
    assert long_lines[1] not in texts[3] and short_lines[2] not in texts[4]
    assert to_multiset(
        corpus_pipeline.decontaminate(spark, docs_df, data_dir), "doc_id"
    ) == to_multiset([(1,)])


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_pipeline_handles_edge_case_and_empty_tables(spark, tmp_path, rows):
    packed_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, rows))
    first_pieces = to_multiset(packed_df.filter("piece = 0"), "doc_id")
    expected = {5: 1, 6: 2, None: 1, 2**63 - 1: 1, 1: 0, 2: 0, 3: 0}
    assert all(
        first_pieces[doc_id,] == n * bool(rows) for doc_id, n in expected.items()
    )
