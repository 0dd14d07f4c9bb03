"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

A span is a struct of `start`, `rank`, `end`, `kind` and `replacement`. Offsets are zero-based code
point positions and `end` is exclusive. Spans sort by start, then by the rank of their kind.
"""

import codecs
import operator
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskweave.llm.arrays import bind, prefix_scan

Slicer = Callable[[Column, Column], Column]


class PiiType(NamedTuple):
    """A PII type matched by `pattern`, validated by `is_valid` and normalised by `identity`."""

    name: str
    pattern: str
    is_valid: Callable[[Column], Column]
    identity: Callable[[Column], Column]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    octets = F.split(value, r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


def _is_card(value: Column) -> Column:
    def luhn_value(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    reversed_digits = F.reverse(F.regexp_extract_all(value, F.lit("[0-9]"), 0))
    checksum = F.aggregate(
        F.transform(reversed_digits, luhn_value), F.lit(0), lambda acc, x: acc + x
    )
    return F.length(_digits(value)).between(12, 19) & (checksum % 10 == 0)


def _is_phone(value: Column) -> Column:
    return F.length(_digits(value)).between(9, 15)


# The lookbehinds and possessive quantifiers do not affect what matches. Without them, a long run
# of letters or digits takes quadratic time or overflows the stack.
PII_TYPES = (
    PiiType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
        F.lower,
    ),
    PiiType(
        "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address, F.lower
    ),
    PiiType("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card, _digits),
    PiiType("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone, _digits),
)


def identifier_spans(text: Column) -> Column:
    """Return the sorted spans of all PII types. Only spans of different types can overlap."""

    def find_spans(rank: int, pii_type: PiiType) -> Column:
        valid = F.filter(
            find_match_spans(text, pii_type.pattern),
            lambda match: pii_type.is_valid(match["value"]),
        )
        placeholder = F.lit(f"[{pii_type.name.upper()}]")
        return F.transform(
            valid, lambda match: span(match, rank, pii_type.name, placeholder)
        )

    spans = F.sort_array(
        F.concat(
            *(find_spans(rank, pii_type) for rank, pii_type in enumerate(PII_TYPES))
        )
    )
    return F.when(text.rlike("[0-9@]"), spans).otherwise(F.array())


def identity(kind: Column, value: Column) -> Column:
    """Return a canonical key for an identifier, regardless of its formatting."""
    normalised = F.coalesce(
        *(
            F.when(kind == pii_type.name, pii_type.identity(value))
            for pii_type in PII_TYPES
        )
    )
    return F.concat_ws(":", kind, normalised)


def span(match: Column, rank: int, kind: str, replacement: Column) -> Column:
    """Build a span struct from a match returned by `find_match_spans`."""
    return F.struct(
        match["start"].alias("start"),
        F.lit(rank).alias("rank"),
        match["end"].alias("end"),
        F.lit(kind).alias("kind"),
        replacement.alias("replacement"),
    )


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return `value`, `start` and `end` for the leftmost non-overlapping matches of `pattern`."""

    def make_match(value: Column, end: Column) -> Column:
        start = end - F.length(value)
        return F.struct(value.alias("value"), start.alias("start"), end.alias("end"))

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        offset_deltas = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        matches = F.zip_with(
            values, prefix_scan(offset_deltas, operator.add), make_match
        )
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return bind(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def with_slicer(text: Column, func: Callable[[Slicer], Column]) -> Column:
    """Return `func(slice_text)`, where `slice_text(start, end)` extracts a substring of `text`.

    Slices use a fixed-width encoding, because UTF-8 needs a scan from the start for each slice.
    """

    def apply_to_encoded(encoded: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            byte_slice = F.substring(encoded, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), byte_slice), "UTF-32")

        return func(slice_text)

    return bind(F.encode(text, "UTF-32"), apply_to_encoded)


def running_max_end(spans: Column) -> Column:
    """Return the running maximum of `end` before each sorted span, then the overall maximum."""
    return prefix_scan(F.array_prepend(spans["end"], 0), F.greatest)


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace the sorted spans in `text`, skipping any span contained in an earlier one."""

    def apply_replacements(slice_text: Slicer, max_ends: Column) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            segment = F.concat(
                slice_text(max_ends[index], span["start"]), span["replacement"]
            )
            return F.when(span["end"] > max_ends[index], segment)

        suffix = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat_ws("", F.transform(spans, build_segment), suffix)

    return with_slicer(
        text,
        lambda slice_text: bind(
            running_max_end(spans),
            lambda max_ends: apply_replacements(slice_text, max_ends),
        ),
    )
