"""Extract the main text of web pages by detecting and removing each host's template.

A host's pages are tokenized into tags and words and concatenated into a suffix array. Long token
runs that recur on many distinct pages form the host's template. Blocks covered by those runs are
removed, and unique runs are kept. Repetition cannot detect ads that vary between pages, so markup
is used too: blocks marked as boilerplate or separated from the headline are removed, and text in a
declared article (an `article` tag or role) must meet a higher threshold to count as template.

Large hosts are split into shards of bounded size, each with its own suffix array. Pages are
deduplicated by content across the host and shard counts are summed, so the output does not depend
on the sharding. If any page of the host declares no article, shards also report runs seen only
once, since a site section's pages may all be in different shards. Otherwise only runs on nearly
all pages matter: shards report their repeated runs, and runs just below the threshold are recounted.
"""

import json
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from riskweave.functions.documents import expand_struct_once
from riskweave.llm.batches import slice_batches, hash_items
from riskweave.llm.corpus import coerce_id, coerce_text
from riskweave.llm.html_blocks import Block, Zone, select_near_headline, read_blocks
from riskweave.llm.suffixes import run_keys, shared_runs
from riskweave.llm.urls import extract_host
from riskweave.operators.lookups import (
    join_lookup,
    with_shuffle_hint,
    prepare_for_skew_join,
)
from riskweave.session import get_shuffle_partitions

_PARSED_SCHEMA = (
    "page_id long, url string, host string, shards long, shard long, "
    "blocks binary, version long, content binary, declared boolean"
)
_SHARD_RUNS_SCHEMA = (
    "host string, shards long, shard long, total long, unreported long, "
    "run array<long>, n_pages array<int>, undeclared array<long>"
)
_EXTRACTED_SCHEMA = "page_id long, url string, text string"
_SHARD_KEYS = ["host", "shard"]
_SHARDS_PER_COPY = 1000


@dataclass(frozen=True)
class TemplateConfig:
    """Thresholds for detecting a host's template.

    A run of `run_tokens` tokens is template if it appears on more than one page and on at least
    `share` of the host's distinct pages. Inside a declared article, it must reach both `article_share`
    and `article_pages`. A block is removed if template runs cover at least `coverage` of its words.
    A shard holds about `shard_pages` pages, or fewer if their size reaches `shard_bytes`.

    A run on at least `section_pages` pages is a section template regardless of share, and is removed
    from pages that declare no article. It is kept if its markup matches most of the page's unique
    text (e.g. a quotation), or if the page consists mostly of such runs (e.g. a near duplicate).
    """

    run_tokens: int = 8
    share: float = 0.3
    article_share: float = 0.8
    article_pages: int = 5
    coverage: float = 0.7
    shard_pages: int = 200
    shard_bytes: int = 8 * 2**20
    section_pages: int = 10

    def on_host(self, n_pages: Column, total: Column) -> Column:
        """Return whether a run on `n_pages` of a host's `total` pages counts as template."""
        return (n_pages > 1) & (n_pages / total >= self.share)

    def in_article(self, n_pages: Column, total: Column) -> Column:
        """Return whether a run counts as template even inside a declared article."""
        is_frequent = (n_pages >= self.article_pages) & (
            n_pages / total >= self.article_share
        )
        return self.on_host(n_pages, total) & is_frequent


def extract_main_text(
    pages: DataFrame, template: TemplateConfig = TemplateConfig()
) -> DataFrame:
    """Return `page_id`, `url` and main `text` for every row, with blocks joined by blank lines.

    Null or empty `html` gives empty text, and malformed markup is parsed best-effort. Pages with the
    same article count once, so duplicates are not mistaken for template. Duplicate rows are all
    returned. A page with no host, or the only page of its host, is extracted using markup alone.
    """
    pages_with_host = pages.select(
        coerce_id("page_id"),
        F.col("url").cast("string"),
        extract_host(coerce_text("url")).alias("host"),
        coerce_text("html"),
    )
    shards_by_size = F.sum(F.octet_length("html")) / template.shard_bytes
    n_shards = F.ceil(
        F.greatest(shards_by_size, F.count("*") / template.shard_pages)
    ).alias("shards")
    large_hosts = pages_with_host.groupBy("host").agg(n_shards).filter("shards > 1")
    # All passes over the pages reuse this shuffle, so each page is parsed only once.
    parsed = (
        join_lookup(pages_with_host, large_hosts, "host", "left")
        .withColumn("shards", F.coalesce("shards", F.lit(1)))
        .withColumn("shard", F.pmod(F.xxhash64("page_id", "url", "html"), "shards"))
        .select("page_id", "url", "host", "shards", "shard", "html")
        .mapInArrow(_parse_pages, _PARSED_SCHEMA)
        .repartition(*_SHARD_KEYS)
    )
    flagged_pages = parsed.join(
        with_shuffle_hint(_representative_versions(parsed)), _SHARD_KEYS, "left"
    ).withColumn(
        "counted",
        F.coalesce(F.array_contains("counted", F.col("version")), F.lit(False)),
    )
    shard_runs = _count_shard_runs(flagged_pages, template)
    partial_counts = shard_runs.select("host", F.inline(F.arrays_zip("run", "n_pages")))
    counts = partial_counts.groupBy("host", "run").agg(
        F.sum("n_pages").alias("n_pages")
    )
    counts = counts.select(expand_struct_once(F.struct("*")))
    return (
        parsed.join(
            with_shuffle_hint(
                _host_templates(flagged_pages, shard_runs, counts, template)
            ),
            _SHARD_KEYS,
            "left",
        )
        .join(
            with_shuffle_hint(_section_templates(shard_runs, counts, template)),
            _SHARD_KEYS,
            "left",
        )
        .mapInArrow(partial(_extract_articles, template), _EXTRACTED_SCHEMA)
    )


def _representative_versions(parsed: DataFrame) -> DataFrame:
    """Pick one page version per host and content hash, listed in `counted` by `host` and `shard`.

    `all_declared` is true if every page of the host that has content declares an article.
    """
    min_version = F.min(F.struct("version", "shard"))
    representatives = (
        parsed.select(expand_struct_once(F.struct("*")))
        .filter((F.col("host") != "") & F.isnotnull("content"))
        .groupBy("host", "content")
        .agg(min_version.alias("least"), F.min("declared").alias("declared"))
        .select(
            expand_struct_once(
                F.struct("host", "least.version", "least.shard", "declared")
            )
        )
    )
    hosts = representatives.groupBy("host").agg(F.min("declared").alias("all_declared"))
    return (
        representatives.groupBy(*_SHARD_KEYS)
        .agg(F.collect_list("version").alias("counted"))
        .join(with_shuffle_hint(prepare_for_skew_join(hosts, "host")), "host")
    )


def _count_shard_runs(flagged_pages: DataFrame, template: TemplateConfig) -> DataFrame:
    """Return each shard's `total` of counted pages, and each reported `run` with its `n_pages`.

    `unreported` is the maximum number of pages by which the shard may undercount a run.
    `undeclared` lists candidate section template runs from pages without a declared article.
    """

    def count_runs(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        host, n_shards, shard = (part.as_py() for part in key)
        if not host or not (pages := _distinct_versions(batches)):
            return
        streams = []
        undeclared_runs = [np.empty(0, np.int64)]
        for page in pages:
            stream = _token_stream(_deserialize_blocks(page["blocks"]))
            if page["counted"]:
                streams.append(stream)
            if not page["declared"]:
                undeclared_runs.append(_hash_token_runs(stream, template))
        # A run that reaches article_share on a host also does so in some shard, which must report it.
        can_skip_singletons = (
            pages[0]["all_declared"] and len(streams) * template.article_share > 1
        )
        min_pages = 2 if n_shards == 1 or can_skip_singletons else 1
        runs, n_pages = shared_runs(streams, template.run_tokens, min_pages)
        candidate_runs = np.unique(np.concatenate(undeclared_runs))
        yield pa.record_batch(
            {
                "host": [host],
                "shards": [n_shards],
                "shard": [shard],
                "total": [len(streams)],
                "unreported": [min_pages - 1 if n_shards > 1 else 0],
                "run": [runs],
                "n_pages": [n_pages.astype(np.int32)],
                "undeclared": [
                    (
                        candidate_runs
                        if n_shards > 1
                        else np.intersect1d(runs, candidate_runs)
                    )
                ],
            }
        )

    # All consumers of the result reuse one shuffle, so each suffix array is built only once.
    shard_runs = flagged_pages.groupBy("host", "shards", "shard").applyInArrow(
        count_runs, _SHARD_RUNS_SCHEMA
    )
    return shard_runs.repartition(*_SHARD_KEYS).select(
        expand_struct_once(F.struct("*"))
    )


def _host_templates(
    flagged_pages: DataFrame,
    shard_runs: DataFrame,
    counts: DataFrame,
    template: TemplateConfig,
) -> DataFrame:
    """Return the host's template `runs` and their `article_runs` subset, per `host` and `shard`."""
    n_pages, total = F.col("n_pages"), F.col("total")
    totals = shard_runs.groupBy("host", "shards").agg(
        F.sum("total").alias("total"), F.sum("unreported").alias("unreported")
    )
    upper_bound = n_pages + F.col("unreported")
    needs_recount = template.in_article(upper_bound, total) & ~template.in_article(
        n_pages, total
    )
    frequent_runs = (
        counts.join(with_shuffle_hint(prepare_for_skew_join(totals, "host")), "host")
        .filter(template.on_host(n_pages, total) | needs_recount)
        .select(expand_struct_once(F.struct("*")))
    )
    return _explode_shards(
        frequent_runs.filter(~needs_recount)
        .drop("unreported")
        .unionByName(
            _recount_runs(flagged_pages, frequent_runs.filter(needs_recount), template)
        )
        .groupBy("host", "shards")
        .agg(
            F.collect_list(
                F.when(template.on_host(n_pages, total), F.col("run"))
            ).alias("runs"),
            F.collect_list(
                F.when(template.in_article(n_pages, total), F.col("run"))
            ).alias("article_runs"),
        )
    )


def _recount_runs(
    flagged_pages: DataFrame, borderline_runs: DataFrame, template: TemplateConfig
) -> DataFrame:
    """Compute the exact `n_pages` of `borderline_runs` by scanning every counted page."""
    host_cols = ["host", "shards", "total"]

    def match_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matches = [
                np.intersect1d(
                    _hash_token_runs(_token_stream(blocks), template),
                    runs.values.to_numpy(),
                )
                for blocks, runs in zip(_iter_page_blocks(batch), batch["runs"])
            ]
            yield batch.select(host_cols).append_column(
                "runs", pa.array(matches, pa.list_(pa.int64()))
            )

    runs_by_shard = _explode_shards(
        borderline_runs.groupBy(*host_cols).agg(F.collect_list("run").alias("runs"))
    )
    return (
        flagged_pages.join(with_shuffle_hint(runs_by_shard), _SHARD_KEYS, "left")
        .select(expand_struct_once(F.struct("*")))
        .filter(F.col("counted") & F.isnotnull("runs"))
        .select(*host_cols, "blocks", "runs")
        .mapInArrow(
            match_runs, "host string, shards long, total long, runs array<long>"
        )
        .select(*host_cols, F.explode("runs").alias("run"))
        .groupBy(*host_cols, "run")
        .agg(F.count("*").alias("n_pages"))
    )


def _explode_shards(hosts: DataFrame) -> DataFrame:
    """Explode each host row into one row per `shard`."""
    # Explode in two stages so that no single task writes the rows for all shards of a hot host.
    first_shard = F.col("first")
    last_shard = F.col("shards") - 1
    chunk_starts = F.sequence(F.lit(0), last_shard, F.lit(_SHARDS_PER_COPY))
    shard_ids = F.sequence(
        first_shard, F.least(first_shard + _SHARDS_PER_COPY - 1, last_shard)
    )
    return (
        hosts.withColumn("first", F.explode(chunk_starts))
        .repartition(get_shuffle_partitions(hosts.sparkSession), "host", "first")
        .withColumn("shard", F.explode(shard_ids))
        .drop("first", "shards")
    )


def _section_templates(
    shard_runs: DataFrame, counts: DataFrame, template: TemplateConfig
) -> DataFrame:
    """Return the `section_runs` on pages without a declared article, per `host` and `shard`."""
    frequent_runs = counts.filter(F.col("n_pages") >= max(template.section_pages, 2))
    return (
        shard_runs.select(*_SHARD_KEYS, F.explode("undeclared").alias("run"))
        .join(with_shuffle_hint(frequent_runs), ["host", "run"], "semi")
        .groupBy(*_SHARD_KEYS)
        .agg(F.collect_list("run").alias("section_runs"))
    )


def _parse_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse each page into zlib-compressed blocks, since the shuffle codec compresses prose poorly.

    `version` is a hash of all blocks. `content` is a hash of the content zone's text, or null if empty.
    """
    for batch in slice_batches(batches, "html"):
        packed, content_hashes, has_article = [], [], []
        for blocks in map(read_blocks, batch["html"].to_pylist()):
            zone = _content_zone(blocks)
            content = " ".join(block.text for block in blocks if block.zone == zone)
            packed.append(
                zlib.compress(json.dumps(blocks, ensure_ascii=False).encode(), 1)
            )
            content_hashes.append(
                xxh3_128_digest(content.encode()) if content else None
            )
            has_article.append(zone == Zone.ARTICLE)
        yield (
            batch.drop_columns("html")
            .append_column("blocks", pa.array(packed))
            .append_column("version", pa.array(hash_items(packed).view(np.int64)))
            .append_column("content", pa.array(content_hashes, pa.binary()))
            .append_column("declared", pa.array(has_article))
        )


def _deserialize_blocks(packed: bytes) -> list[Block]:
    return [Block(*fields) for fields in json.loads(zlib.decompress(packed))]


def _iter_page_blocks(batch: pa.RecordBatch) -> Iterator[list[Block]]:
    return map(_deserialize_blocks, batch["blocks"].to_pylist())


def _content_zone(blocks: list[Block]) -> int:
    return max([Zone.UNMARKED, *(block.zone for block in blocks)])


def _token_stream(blocks: list[Block]) -> np.ndarray:
    return hash_items(
        " ".join(f"{block.tags} {block.text}" for block in blocks).encode().split()
    )


def _hash_token_runs(tokens: np.ndarray, template: TemplateConfig) -> np.ndarray:
    return run_keys(
        tokens, np.arange(len(tokens) - template.run_tokens + 1), template.run_tokens
    )


def _distinct_versions(batches: Iterable[pa.RecordBatch]) -> list[dict]:
    """Deduplicate pages by `version`, skipping those without content."""
    rows = (row for batch in batches for row in batch.to_pylist())
    return list({row["version"]: row for row in rows if row["content"]}.values())


def _extract_articles(
    template: TemplateConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        page_runs = zip(batch["runs"], batch["article_runs"], batch["section_runs"])
        texts = [
            _extract_article_text(template, blocks, *runs)
            for blocks, runs in zip(_iter_page_blocks(batch), page_runs)
        ]
        yield batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )


def _extract_article_text(
    template: TemplateConfig,
    blocks: list[Block],
    runs: pa.ListScalar,
    article_runs: pa.ListScalar,
    section_runs: pa.ListScalar,
) -> str:
    zone = _content_zone(blocks)

    def filter_content(*excluded_runs: pa.ListScalar) -> list[int]:
        uncovered_indexes = range(len(blocks))
        if run_arrays := [
            run_list.values.to_numpy() for run_list in excluded_runs if run_list.values
        ]:
            uncovered_indexes = _uncovered_block_indexes(
                blocks, np.concatenate(run_arrays), template
            )
        return [i for i in uncovered_indexes if blocks[i].zone == zone]

    content_indexes = filter_content(article_runs if zone == Zone.ARTICLE else runs)
    if zone != Zone.ARTICLE and section_runs.values:
        content_indexes = _with_quotations(
            blocks, content_indexes, filter_content(runs, section_runs)
        )
    return "\n\n".join(
        blocks[i].text for i in select_near_headline(blocks, content_indexes)
    )


def _with_quotations(
    blocks: list[Block], content_indexes: list[int], unique_indexes: list[int]
) -> list[int]:
    """Return the indexes of the unique blocks plus content blocks that share their dominant path.

    Returns all of `content_indexes` if the unique blocks hold at most half of the content text.
    """
    chars_by_path = Counter()
    for i in unique_indexes:
        chars_by_path[blocks[i].path] += len(blocks[i].text)
    if 2 * chars_by_path.total() <= sum(len(blocks[i].text) for i in content_indexes):
        return content_indexes
    dominant_path = max(chars_by_path, key=chars_by_path.get)
    return sorted(
        {
            *unique_indexes,
            *(i for i in content_indexes if blocks[i].path == dominant_path),
        }
    )


def _uncovered_block_indexes(
    blocks: list[Block], runs: np.ndarray, template: TemplateConfig
) -> Iterator[int]:
    """Yield the indexes of blocks whose word coverage by `runs` is below `template.coverage`."""
    tokens = _token_stream(blocks)
    run_starts = np.flatnonzero(np.isin(_hash_token_runs(tokens, template), runs))
    is_covered = np.zeros(len(tokens), bool)
    is_covered[run_starts[:, None] + np.arange(template.run_tokens)] = True
    end = 0
    for i, block in enumerate(blocks):
        start = end + len(block.tags.split())
        end = start + block.text.count(" ") + 1
        if is_covered[start:end].mean() < template.coverage:
            yield i
