"""Encode text as token ids using a Hugging Face `tokenizers` file."""

import os
import re
from collections.abc import Sequence
from itertools import pairwise
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

ID_BYTES = 4
ID_TYPE = "<u4"

# Limits each worker's word cache to about 100 MB.
_KNOWN_WORDS = 690_000
_MAX_CACHED_WORD_CHARS = 24

# Latin, Greek and Cyrillic letters, which Unicode normalisation never composes with each other.
_PLAIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_SPACE_PENULTIMATE_BYTES = list(b"\xc2\x80\x81\x9a")
_PUNCTUATION = list(b".,;:!?\n")
# Synthetic text covering the whitespace and spelling edge cases on which tokenizers differ.
_PROBE_TEXT = " It's  one of the \n\n 12 345 camelCase tests , isn't it?\tÉté.\nAnd so: ΣΑΣ, ja! . \n"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts on executors as token ids plus `end_id`, in little-endian 32-bit integers.

    Most tokenizers never merge a word with trailing whitespace or punctuation, so text can be
    encoded word by word. Each worker then caches the ids per word and only tokenizes cache misses.
    If a tokenizer fails the probe for this property, whole texts are encoded instead.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: str, end_id: int):
        tokenizer = Tokenizer.from_file(tokenizer_path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._end = _pack_ids([end_id])
        self._spelling = _model_char_map(tokenizer)
        letters = "".join(map(chr, self._spelling)).replace(" ", "")
        self._plain_word = re.compile(f" [{letters}]+" if letters else "(?!)")
        self._by_word = self._encode_words(tokenizer, {}, [_PROBE_TEXT]) == [
            _encode(tokenizer, _PROBE_TEXT)
        ]
        # A worker deserialises a broadcast value once, so its word cache persists across tasks.
        self._per_worker = spark.sparkContext.broadcast((tokenizer, {}))

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """Return the packed token ids of each text."""
        tokenizer, cache = self._per_worker.value
        if self._by_word:
            return [
                ids + self._end for ids in self._encode_words(tokenizer, cache, texts)
            ]
        return [_encode(tokenizer, text) + self._end for text in texts]

    def _encode_words(
        self, tokenizer: Tokenizer, cache: dict[str, bytes], texts: Sequence[str]
    ) -> list[bytes]:
        model = tokenizer.model

        def encode_word(word: str) -> bytes:
            if self._plain_word.fullmatch(word):
                # Plain words can skip normalising and pre-tokenizing, which cost more than merges.
                tokens = model.tokenize(word.translate(self._spelling))
                ids = _pack_ids([token.id for token in tokens])
            else:
                ids = _encode(tokenizer, word)
            if len(cache) < _KNOWN_WORDS and len(word) <= _MAX_CACHED_WORD_CHARS:
                cache[word] = ids
            return ids

        words, text_bounds = _split_words(texts)
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = pa.array(
            [cache.get(word) or encode_word(word) for word in distinct],
            pa.large_binary(),
        )
        _, offsets, content = ids.take(words.indices).buffers()
        bounds = np.frombuffer(offsets, np.int64)[text_bounds].tolist()
        return [content[start:end].to_pybytes() for start, end in pairwise(bounds)]


def _pack_ids(ids: Sequence[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


def _encode(tokenizer: Tokenizer, text: str) -> bytes:
    return _pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)


def _split_words(texts: Sequence[str]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts after each word. Return the pieces and the piece index of each text boundary."""
    raw = [text.encode() for text in texts]
    content = pa.py_buffer(b"".join(raw))
    data = np.frombuffer(content, np.uint8)
    spaces = np.flatnonzero(data[2:] == ord(" ")) + 2
    punctuation = np.flatnonzero(np.isin(data, _PUNCTUATION, kind="sort"))
    text_bounds = np.cumsum([0, *map(len, raw)])

    is_boundary = np.zeros(len(data) + 1, bool)
    after_space = (data[spaces - 1] <= ord(" ")) | np.isin(
        data[spaces - 2], _SPACE_PENULTIMATE_BYTES
    )
    is_boundary[spaces] = ~after_space
    is_boundary[punctuation] = np.strings.isalpha(data[punctuation - 1].view("S1"))
    is_boundary[text_bounds] = True
    offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), content
    )
    return words.dictionary_encode(), np.searchsorted(offsets, text_bounds)


def _model_char_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map the leading space, and each letter that never splits a word, to its model input form."""

    def preprocess(text: str) -> str:
        normalised = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        pieces = (
            tokenizer.pre_tokenizer.pre_tokenize_str(normalised)
            if tokenizer.pre_tokenizer
            else []
        )
        return pieces[0][0] if len(pieces) == 1 else ""

    added_tokens = tokenizer.get_added_tokens_decoder().values()
    prefix = preprocess(" a")
    if not prefix.endswith("a") or any(
        token.content.strip().isalpha() for token in added_tokens
    ):
        return {}
    probes = {ord(letter): preprocess(f" a{letter}a") for letter in _PLAIN_LETTERS}
    char_map = {
        code_point: word[len(prefix) : -1]
        for code_point, word in probes.items()
        if word
    }
    return char_map | {ord(" "): prefix[:-1]}
