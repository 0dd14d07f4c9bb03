"""Tests for tokenization and for reading and writing token files."""

import random
import struct
import zlib
from itertools import accumulate

import pytest
from pyarrow import orc
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer, models

from riskweave.llm.queries import token_file_contents
from riskweave.llm.token_files import OrcLayout, read_token_files, write_token_files
from riskweave.llm.tokens import Encoder, tokenizer_file
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    physical_plan,
    random_text,
    table,
)

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"


def reference_token_ids(name, texts, eos_id):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [(*encoding.ids, eos_id) for encoding in encodings]


def packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_cached_word_encoding_matches_full_text_encoding(spark, monkeypatch, name):
    monkeypatch.setattr("riskweave.llm.tokens._KNOWN_WORDS", 50)
    fragments = [*" \n\t\x1c\x85\u00a0\u3000\u0301'sΣa1.😀"]
    fragments += [*"\u1680\u2009\u2028\u205f\x00\x7fİÉßŉª,!?:"]
    fragments += [" ", " ", " ", "the", "'ll", "<|endoftext|>"]
    rng = random.Random(8)
    encoder = Encoder(spark, tokenizer_file(name), 9)
    for _ in range(3):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(1000)
        ]
        assert encoder.encode(texts) == list(
            map(packed, reference_token_ids(name, texts, 9))
        )


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_encoding_matches_reference_for_common_alphabets(spark, name):
    texts = [f"{char} {char} x{char}{char}s {char}." for char in map(chr, range(0x600))]
    encoder = Encoder(spark, tokenizer_file(name), 9)
    for batch in (texts, [""], []):
        assert encoder.encode(batch) == list(
            map(packed, reference_token_ids(name, batch, 9))
        )


def test_text_is_not_split_when_tokenizer_merges_across_spaces(spark, tmp_path):
    vocabulary = {"e": 0, " ": 1, "e ": 2, "x": 3}
    Tokenizer(models.BPE(vocabulary, [("e", " ")])).save(str(tmp_path / "merging.json"))
    assert Encoder(spark, str(tmp_path / "merging.json"), 7).encode(["e x"]) == [
        packed([2, 3, 7])
    ]


def test_sample_round_trips_through_token_files(spark, sample_dir, sample_documents):
    doc_ids, texts = zip(*sorted(sample_documents))
    ids = reference_token_ids(WORDS, texts, 1)
    start_offsets = accumulate(map(len, ids), initial=0)
    expected = zip(
        doc_ids, start_offsets, map(len, ids), map(zlib.crc32, map(packed, ids))
    )
    assert to_multiset(token_file_contents(spark, sample_dir)) == to_multiset(expected)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_edge_case_and_empty_tables_round_trip_in_doc_id_order(spark, tmp_path, rows):
    encoder = Encoder(spark, tokenizer_file(BYTES), 1)
    write_token_files(table(spark, rows), encoder, str(tmp_path))
    actual = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    expected = zip(
        (row[0] for row in rows),
        reference_token_ids(BYTES, [row[1] for row in rows], 1),
    )
    assert to_multiset((row.doc_id, tuple(row.ids)) for row in actual) == to_multiset(
        expected
    )
    assert actual == sorted(
        actual, key=lambda row: (row.doc_id is None, row.doc_id or 0)
    )
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual),
    ][:-1]
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(table(spark, rows), encoder, str(tmp_path))


def test_point_lookup_uses_orc_stripes_and_indexes(spark, tmp_path):
    docs_df = table(
        spark, [(2 * n, random_text(n, 20)) for n in reversed(range(12_000))]
    )
    encoder = Encoder(spark, tokenizer_file(WORDS), 1)
    write_token_files(docs_df, encoder, str(tmp_path), 2, OrcLayout(stripe_bytes=2**16))
    files = [orc.ORCFile(path) for path in sorted(tmp_path.glob("documents/*.orc"))]
    assert all(file.nstripes > 1 and file.row_index_stride == 1000 for file in files)
    written_ids = [
        doc_id for file in files for doc_id in file.read(["doc_id"])[0].to_pylist()
    ]
    assert written_ids == list(range(0, 24_000, 2))

    def count_scanned_rows(doc_id):
        lookup_df = spark.read.orc(str(tmp_path / "documents")).filter(
            f"doc_id = {doc_id}"
        )
        lookup_df.collect()
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    # An odd id is absent but within a row group's min/max range, so only the Bloom filter prunes it.
    assert 0 < count_scanned_rows(5000) <= 1000 and count_scanned_rows(5001) == 0
    lookup_df = read_token_files(spark, str(tmp_path)).filter("doc_id = 5000")
    assert "EqualTo(doc_id,5000)" in physical_plan(lookup_df)
