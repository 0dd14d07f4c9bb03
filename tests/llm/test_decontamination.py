import pytest
import regex

from riskweave.llm.decontamination import (
    ContainmentRule,
    drop_contaminated,
    find_benchmark_items,
)
from riskweave.llm.queries import benchmark_leaks
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    edited,
    random_text,
    sample_rows,
    table,
)

COUNT_COLUMNS = "doc_id", "item_id", "shared_shingles", "item_shingles"


def brute_force(documents, items, rule=ContainmentRule()):
    def tokenize(text):
        return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())

    def build_shingles(words, width):
        return set(zip(*(words[i:] for i in range(min(width, len(words))))))

    max_width = rule.shingle_words
    shingled_items = [
        (item_id, build_shingles(tokenize(text), max_width))
        for item_id, text in set(items)
    ]
    for doc_id, text in set(documents):
        words = tokenize(text)
        doc_shingles = set().union(
            *(build_shingles(words, width + 1) for width in range(max_width))
        )
        for item_id, item_shingles in shingled_items:
            if item_shingles and 100 * len(
                item_shingles & doc_shingles
            ) >= rule.percent * len(item_shingles):
                yield doc_id, item_id, len(item_shingles & doc_shingles), len(
                    item_shingles
                )


def test_sample_leaks_match_brute_force(spark, sample_dir, sample_documents):
    items = sample_rows(spark, sample_dir, "benchmark", "item_id", "text")
    expected = to_multiset(brute_force(sample_documents, items))
    assert (
        expected
        and to_multiset(benchmark_leaks(spark, sample_dir), *COUNT_COLUMNS) == expected
    )


@pytest.mark.parametrize("broadcast_bytes", ["-1", "10m"])
def test_finds_items_of_varying_length_at_or_above_threshold(
    spark, configure, broadcast_bytes
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    items = [(size, random_text(size, size)) for size in (5, 9, 14, 29, 54, 132, 700)]
    passages = [
        edited(text, n, n * size // 100) for size, text in items for n in range(8)
    ]
    passages += [
        text.split(" ", num_dropped)[-1]
        for _, text in items
        for num_dropped in (1, 2, 3, 10, 11)
    ]
    documents = [
        (n, f"{random_text(-n, 900)} {text.upper()}, x")
        for n, text in enumerate(passages, 800)
    ]
    benchmark = table(spark, items, "item_id int, text string")
    matches = find_benchmark_items(table(spark, documents), benchmark)
    expected = to_multiset(brute_force(documents, items))
    assert to_multiset(matches, *COUNT_COLUMNS) == expected
    assert any(5 * shared == 4 * size for _, _, shared, size in expected)
    assert len(expected) < len(documents)


def test_finds_items_shorter_than_a_shingle_in_longer_documents(spark):
    items = [(size, random_text(size, size)) for size in range(1, 6)]
    documents = [
        (n, f"{random_text(50, 20)} {text.upper()}, {random_text(51, 20)}")
        for n, text in items
    ]
    four_word_item = random_text(4, 4)
    documents += [
        (6, f"x y {four_word_item}"),
        (7, four_word_item),
        (8, four_word_item.replace(" ", " x ", 1)),
    ]
    benchmark = table(spark, items, "item_id long, text string")
    matches = find_benchmark_items(table(spark, documents), benchmark)
    expected_pairs = [*((n, n) for n, _ in items), (6, 4), (7, 4)]
    assert to_multiset(matches, *COUNT_COLUMNS) == to_multiset(
        (*pair, 1, 1) for pair in expected_pairs
    )


def test_handles_edge_case_rows_in_both_tables(spark):
    passage = " ".join(random_text(5, 30_000).split()[-12:])
    items = [(1, None), (2, "?!"), (3, "One."), (4, "end"), (None, random_text(4, 9))]
    items += [
        (6, passage),
        (6, passage),
        (7, random_text(1, 20)),
        (7, random_text(3, 20)),
    ]
    documents = table(spark, EDGE_CASE_ROWS)
    benchmark = table(spark, items, "item_id long, text string")
    matches = find_benchmark_items(documents, benchmark)
    assert to_multiset(matches, *COUNT_COLUMNS) == to_multiset(
        brute_force(EDGE_CASE_ROWS, items)
    )
    clean_df = drop_contaminated(documents, benchmark)
    assert clean_df.columns == documents.columns
    expected = [row for row in EDGE_CASE_ROWS if not list(brute_force([row], items))]
    assert to_multiset(clean_df, "doc_id", "text") == to_multiset(expected)


@pytest.mark.parametrize(
    ("documents", "items"), [([], [(1, "a b")]), ([(1, "a b")], [])]
)
def test_empty_input_returns_no_leaks(spark, documents, items):
    benchmark = table(spark, items, "item_id long, text string")
    assert find_benchmark_items(table(spark, documents), benchmark).isEmpty()
