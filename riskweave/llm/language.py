"""Language identification by rank-order profiles of character n-grams.

Implements Cavnar and Trenkle, "N-Gram-Based Text Categorization" (1994). A profile lists n-grams
by descending frequency. The distance between a document and a language is the out-of-place
measure: the sum of the rank differences of the document's n-grams between the two profiles.
"""

import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.llm.batches import slice_batches
from riskweave.llm.corpus import coerce_id, coerce_text

UNDETERMINED = "und"

# An n-gram of one to three code points is bit-packed into a single integer.
_CODE_POINT_BITS = 21
_SPACE = ord(" ")
_CHUNK_CHARS = 2**20
_HAS_LETTER = r"\p{L}"


@dataclass(frozen=True)
class LanguageProfiles:
    """The `ranks` of the sorted `grams` in each of the `languages`; rank `size` means absent."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    def nearest(self, profile: np.ndarray) -> tuple[str, float]:
        """Return the language nearest to a profile and its score, 1 - distance / max distance."""
        indexes = np.searchsorted(self.grams, profile).clip(max=len(self.grams) - 1)
        ranks = self.ranks[indexes]
        is_present = (self.grams[indexes] == profile)[:, None] & (ranks < self.size)
        rank_diffs = np.abs(ranks - np.arange(len(profile))[:, None])
        distances = np.where(is_present, rank_diffs, self.size).sum(axis=0)
        best_idx = distances.argmin()
        return self.languages[best_idx], 1 - distances[best_idx] / (
            self.size * len(profile)
        )


def learn_profiles(
    examples: DataFrame, size: int = 1000, max_languages: int = 250
) -> LanguageProfiles:
    """Build a profile of the `size` most frequent n-grams for each `lang`, across all its texts.

    Rows with no language or no letters are ignored, and duplicate rows count each time. Frequency
    ties are broken by code point. Every task holds the profiles in memory, so exceeding
    `max_languages` raises a ValueError.
    """
    labelled = examples.select(F.col("lang").cast("string"), coerce_text()).dropna(
        subset="lang"
    )
    counts = labelled.mapInArrow(
        _count_ngrams_by_language, "lang string, gram long, n long"
    )
    totals = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top_ngrams = totals.select("lang", "gram", rank.alias("place")).filter(
        F.col("place") <= size
    )
    rank_table = top_ngrams.limit(size * max_languages + 1).toArrow()
    languages, col_indexes = np.unique(
        rank_table["lang"].to_numpy(), return_inverse=True
    )
    if len(languages) > max_languages:
        raise ValueError(f"The examples are in more than {max_languages} languages")
    ngrams, row_indexes = np.unique(rank_table["gram"].to_numpy(), return_inverse=True)
    ranks = np.full((len(ngrams), len(languages)), size, np.min_scalar_type(size))
    ranks[row_indexes, col_indexes] = rank_table["place"].to_numpy() - 1
    return LanguageProfiles(languages.tolist(), ngrams, ranks, size)


def predict_language(
    text: Column, profiles: LanguageProfiles, document_grams: int = 300
) -> Column:
    """Return a struct of `lang_pred` and `score` (0 to 1) for a non-null text column."""

    def predict(text: str, code_points: np.ndarray) -> tuple[str, float]:
        if not profiles.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        ngrams, counts = _count_ngrams(code_points)
        return profiles.nearest(
            ngrams[np.argsort(-counts, kind="stable")[:document_grams]]
        )

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def nearest_language(column: pa.Array) -> pa.Array:
        predictions = []
        for batch in slice_batches([pa.record_batch({"text": column})], "text"):
            texts = batch["text"].to_pylist()
            predictions += map(predict, texts, _normalize_code_points(texts))
        return pa.array(
            predictions, pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        )

    return nearest_language(text)


def identify_languages(documents: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` for every row, based only on its full text.

    Null texts and texts without letters get `und` with score 0, as do all texts when there are
    no profiles. Ties are broken by language name.
    """
    prediction = predict_language(coerce_text(), profiles).alias("found")
    return documents.select(coerce_id(), prediction).select("doc_id", "found.*")


def keep_known_languages(
    documents: DataFrame, profiles: LanguageProfiles, min_score: float = 0.25
) -> DataFrame:
    """Filter to rows that match a profiled language with a score of at least `min_score`.

    With no profiles to score against, only rows without letters are dropped.
    """
    if not profiles.languages:
        return documents.filter(coerce_text().rlike(_HAS_LETTER))
    prediction = predict_language(coerce_text(), profiles)
    return documents.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def _normalize_code_points(texts: list[str]) -> list[np.ndarray]:
    """Return each text's lowercased code points, with one space around each run of letters."""
    padded = [f" {text.lower()} " for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    char_map = np.full(code_points.max() + 1, _SPACE, np.uint32)
    for code_point in np.flatnonzero(np.bincount(code_points)):
        if unicodedata.category(chr(code_point))[0] in "LM":
            char_map[code_point] = code_point
    per_text = np.split(
        char_map[code_points], np.cumsum([len(text) for text in padded])[:-1]
    )
    return [
        chars[np.append(True, (chars[1:] != _SPACE) | (chars[:-1] != _SPACE))]
        for chars in per_text
    ]


def _count_ngrams(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams within space-padded words, and their counts."""
    chunk_counts = []
    for start in range(0, len(code_points), _CHUNK_CHARS):
        unigrams = code_points[start : start + _CHUNK_CHARS + 2].astype(np.int64)
        bigrams = unigrams[:-1] << _CODE_POINT_BITS | unigrams[1:]
        trigrams = bigrams[:-1] << _CODE_POINT_BITS | unigrams[2:]
        in_word = unigrams != _SPACE
        chunk = slice(_CHUNK_CHARS)
        ngrams = [
            unigrams[chunk][in_word[chunk]],
            bigrams[chunk],
            trigrams[in_word[1:-1]],
        ]
        chunk_counts.append(np.unique(np.concatenate(ngrams), return_counts=True))
    if len(chunk_counts) == 1:
        return chunk_counts[0]
    ngrams, counts = map(np.concatenate, zip(*chunk_counts))
    ngrams, inverse = np.unique(ngrams, return_inverse=True)
    return ngrams, np.bincount(inverse, counts).astype(np.int64)


def _count_ngrams_by_language(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        texts_by_language: dict[str, list[str]] = {}
        for language, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            texts_by_language.setdefault(language, []).append(text)
        joined_texts = [" ".join(texts) for texts in texts_by_language.values()]
        for language, code_points in zip(
            texts_by_language, _normalize_code_points(joined_texts)
        ):
            ngrams, counts = _count_ngrams(code_points)
            languages = pa.repeat(language, len(ngrams))
            yield pa.record_batch({"lang": languages, "gram": ngrams, "n": counts})
