"""Sanitise documents by redacting PII and the terms that could be used to re-identify it.

Based on Sánchez and Batet, "C-sanitized" (2016). Every identifier in a document is a protected
entity with information content -log p(entity). The disclosure risk of a term in that document is
its pointwise mutual information (PMI) with the entity, log p(entity | term) / p(entity), computed
over the corpus. In every document that mentions the entity, a term that reaches the disclosure
threshold is generalised to a prefix, or removed if the prefix also reaches the threshold.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.functions.documents import evaluate_once
from riskweave.llm.arrays import bind
from riskweave.llm.corpus import keyed_texts, stored
from riskweave.llm.personal_data import (
    PII_TYPES,
    Slicer,
    running_max_end,
    identifier_spans,
    identity,
    find_match_spans,
    replace_spans,
    span,
    with_slicer,
)
from riskweave.operators.lookups import (
    broadcast_if_small,
    with_shuffle_hint,
    prepare_for_skew_join,
)

REMOVED = "[REMOVED]"

_TERM = r"[\p{L}\p{M}\p{N}]+"
_ELLIPSIS = "…"


@dataclass(frozen=True)
class DisclosurePolicy:
    """Settings for detecting and generalising terms that disclose an entity.

    A term discloses an entity if they co-occur in at least `min_documents` documents and their PMI
    is at least `max_share` of the entity's information content. A generalised term keeps its first
    `stem_chars` characters.
    """

    max_share: float = 0.9
    min_documents: int = 3
    stem_chars: int = 3


def sanitise(
    documents: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return the `doc_id`, sanitised `text` and sorted `spans` for every row.

    The spans include the PII spans from `personal_data`, plus a `term` span for each occurrence of
    a term that discloses an entity in the same text. Text without identifiers is unchanged, and
    null text becomes empty. Duplicate rows are counted and returned individually.
    """
    texts = keyed_texts(documents)
    scanned = texts.withColumn("spans", evaluate_once(identifier_spans(F.col("text"))))
    has_identifier = F.size("spans") > 0
    pii_docs = stored(scanned.filter(has_identifier))
    mentions = stored(_recurring_mentions(pii_docs, policy))
    replacements = stored(_term_replacements(texts, pii_docs, mentions, policy))
    disclosing_terms = stored(_disclosing_terms(pii_docs, mentions, replacements))

    term_spans = prepare_for_skew_join(_term_spans(pii_docs, disclosing_terms), "key")
    spans = bind(
        F.sort_array(F.concat("spans", F.coalesce("added", F.array()))),
        _drop_covered_terms,
    )
    redacted = pii_docs.join(with_shuffle_hint(term_spans), "key", "left").withColumn(
        "spans", evaluate_once(spans)
    )
    redacted = redacted.withColumn("text", replace_spans(F.col("text"), F.col("spans")))
    unchanged = scanned.filter(~has_identifier)
    return (
        redacted.drop("added")
        .unionByName(unchanged)
        .select("key.doc_id", "text", "spans")
    )


def _recurring_mentions(pii_docs: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Return distinct (`key`, `entity`) pairs with document count `n_entity` >= `min_documents`."""

    def extract_entities(slice_text: Slicer) -> Column:
        return F.transform(
            "spans", lambda s: identity(s["kind"], slice_text(s["start"], s["end"]))
        )

    entities = F.array_distinct(with_slicer(F.col("text"), extract_entities))
    mentions = stored(pii_docs.select("key", F.explode(entities).alias("entity")))
    counts = mentions.groupBy("entity").agg(F.count("*").alias("n_entity"))
    recurring = counts.filter(F.col("n_entity") >= policy.min_documents)
    return mentions.distinct().join(
        with_shuffle_hint(prepare_for_skew_join(recurring, "entity")), "entity"
    )


def _term_replacements(
    texts: DataFrame, pii_docs: DataFrame, mentions: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Return the `replacement` for each pair of `entity` and disclosing `term`."""
    n_documents = texts.count()

    def generalise(term: Column) -> Column:
        return F.concat(F.left(term, F.lit(policy.stem_chars)), F.lit(_ELLIPSIS))

    def is_disclosing(n_both: Column, n_entity: Column) -> Column:
        information = F.log(n_documents / n_entity)
        pmi = information + F.log(n_both / F.col("n_form"))
        return (pmi > 0) & (pmi >= policy.max_share * information)

    term = F.col("term")
    n_entity = F.col("n_entity")
    max_n_entity = F.col("commonest")
    terms = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(_TERM), 0))
    all_forms = bind(
        terms, lambda arr: F.array_union(arr, F.transform(arr, generalise))
    )
    form_counts = stored(
        texts.select(F.explode(all_forms).alias("form"))
        .groupBy("form")
        .agg(F.count("*").alias("n_form"))
        .filter(F.col("n_form") >= policy.min_documents)
    )
    # Prune forms before joining them to entities. A form too common to disclose a document's most
    # frequent entity, even if it occurred in all of that entity's documents, cannot disclose any.
    max_entity_counts = stored(
        mentions.groupBy("key").agg(F.max(n_entity).alias("commonest"))
    )
    candidates = (
        pii_docs.join(broadcast_if_small(max_entity_counts), "key")
        .select("key", max_n_entity, F.explode(all_forms).alias("form"))
        .join(broadcast_if_small(form_counts), "form")
        .filter(is_disclosing(max_n_entity, max_n_entity))
    )
    disclosing_forms = stored(
        candidates.join(broadcast_if_small(mentions), "key")
        .filter(is_disclosing(F.least(n_entity, "n_form"), n_entity))
        .groupBy("entity", "form", "n_entity", "n_form")
        .agg(F.count("*").alias("n_both"))
        .filter(
            (F.col("n_both") >= policy.min_documents)
            & is_disclosing(F.col("n_both"), n_entity)
        )
        .select("entity", "form")
    )
    is_stem = F.col("form").endswith(_ELLIPSIS)
    stems = disclosing_forms.filter(is_stem).withColumn("stem_reveals", F.lit(True))
    full_terms = disclosing_forms.filter(~is_stem).select(
        "entity", F.col("form").alias("term")
    )
    stem_is_safe = F.isnull("stem_reveals") & (F.length(term) > policy.stem_chars)
    replacement = F.when(stem_is_safe, F.col("form")).otherwise(REMOVED)
    return (
        full_terms.withColumn("form", generalise(term))
        .join(with_shuffle_hint(stems), ["entity", "form"], "left")
        .select("entity", "term", replacement.alias("replacement"))
    )


def _disclosing_terms(
    pii_docs: DataFrame, mentions: DataFrame, replacements: DataFrame
) -> DataFrame:
    """Return the strictest `replacement` for each `term` that discloses an entity, per `key`."""
    terms = F.transform(
        F.regexp_extract_all("text", F.lit(_TERM), 0), lambda term: F.lower(term)
    )
    strictest = F.max_by("replacement", F.col("replacement") == REMOVED)
    return (
        pii_docs.select("key", F.explode(F.array_distinct(terms)).alias("term"))
        .join(broadcast_if_small(replacements), "term")
        .distinct()
        .join(with_shuffle_hint(mentions), ["key", "entity"], "semi")
        .groupBy("key", "term")
        .agg(strictest.alias("replacement"))
    )


def _term_spans(pii_docs: DataFrame, disclosing_terms: DataFrame) -> DataFrame:
    """Collect the spans of all disclosing terms into `added`, for each `key` that has any."""
    disclosing_terms = broadcast_if_small(disclosing_terms)
    term_span = span(F.col("match"), len(PII_TYPES), "term", F.col("replacement"))
    return (
        pii_docs.join(disclosing_terms, "key", "semi")
        .select("key", F.explode(find_match_spans(F.col("text"), _TERM)).alias("match"))
        .withColumn("term", F.lower("match.value"))
        .join(disclosing_terms, ["key", "term"])
        .groupBy("key")
        .agg(F.collect_set(term_span).alias("added"))
    )


def _drop_covered_terms(spans: Column) -> Column:
    """Drop term spans that are contained in an earlier span. `spans` must be sorted."""
    return bind(
        running_max_end(spans),
        lambda max_ends: F.filter(
            spans, lambda s, i: (s["kind"] != "term") | (s["end"] > max_ends[i])
        ),
    )
