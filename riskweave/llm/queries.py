"""Queries that run the operators on a directory of tables with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm.corpus import read_table
from riskweave.llm.decontamination import find_benchmark_items
from riskweave.llm.language import identify_languages, learn_profiles
from riskweave.llm.line_dedup import deduplicate_lines
from riskweave.llm.main_text import extract_main_text
from riskweave.llm.near_duplicates import group_near_duplicates
from riskweave.llm.packing import split_into_pieces, pack_pieces
from riskweave.llm.personal_data import PII_TYPES
from riskweave.llm.quality import evaluate_quality
from riskweave.llm.sanitisation import sanitise
from riskweave.llm.sketches import SimilarityConfig
from riskweave.llm.token_files import ids_checksum, read_token_files, write_token_files
from riskweave.llm.tokens import Encoder, tokenizer_file
from riskweave.storage.scratch import scratch_folder


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each (document, benchmark item) pair where the document contains the item."""
    documents = read_table(spark, data_dir, "documents")
    return find_benchmark_items(documents, read_table(spark, data_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using word bigram shingles and flag which to keep."""
    documents = read_table(spark, data_dir, "documents")
    return group_near_duplicates(documents, SimilarityConfig(shingle_words=2))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts, a hash of its PII spans, and all sanitised spans."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    pii_kinds = [pii_type.name for pii_type in PII_TYPES]
    return sanitise(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii_kinds
        ),
        F.sha2(format_spans(filter_spans(*pii_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it passes its language's certified cutoff."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return evaluate_quality(documents, labels).select(
        "doc_id", *count_cols, "base_failed", "kept", "worst_rule", "severity", "cutoff"
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece with its token id checksum and its placement in a sequence."""
    pieces = training_pieces(read_table(spark, data_dir, "documents"), tokenizer_dir)
    return pack_pieces(pieces.drop("ids"))


def training_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split documents into pieces of byte-level BPE ids, each with an `ids_crc32` checksum."""
    tokenizer = tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    pieces = split_into_pieces(
        documents, Encoder(documents.sparkSession, tokenizer, end_id=2)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select("doc_id", "piece", "start", "length", checksum, "ids")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of them from profile training."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = identify_languages(
        documents, learn_profiles(documents.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def token_file_contents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token ids to ORC files, then read back each document's position and checksum."""
    output_dir = output_dir or scratch_folder(spark, "tokens")
    encoder = Encoder(
        spark, tokenizer_file("word_bpe_49k.json", tokenizer_dir), end_id=1
    )
    write_token_files(read_table(spark, data_dir, "documents"), encoder, output_dir)
    checksum = ids_checksum(F.col("ids")).alias("ids_crc32")
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", checksum
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page and add its character count."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines from each document that are within one word edit of an earlier line."""
    return deduplicate_lines(read_table(spark, data_dir, "documents"))
