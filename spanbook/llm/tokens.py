"""Encode texts as token ids within a Spark task using the ``tokenizers`` library."""

import os
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from tokenizers import Tokenizer

from spanbook.llm.arrays import Words, slice_batches_by_size, lengths_to_offsets

# Above this size, the cache evicts all but its oldest eighth, which holds the most common words.
MAX_CACHED_WORDS = 1_500_000
_BYTES_PER_CALL = 1 << 12
# Delimits the words batched into one tokenizer call; chosen because it is rare in text.
_SEPARATOR = "~"
# Covers every kind of ASCII whitespace, adjacent to letters, digits, punctuation and an accent.
_PROBE_TEXT = " It's\t12  3,\n(e \N{COMBINING ACUTE ACCENT})\x0bA\x0cb\r\n"
# A plain word is a stem of these letters followed by an optional suffix of this punctuation.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
_PUNCTUATION = ".,:;!?"
_ID_DTYPE = np.dtype(np.uint32)
_EMPTY_IDS = pa.scalar(b"", pa.large_binary())


class Encoder:
    """Encodes texts without special tokens, truncation or padding.

    If the tokenizer discards whitespace and encodes words independently, each distinct word is
    encoded once and its ids are cached. This produces the same ids several times faster. If it is
    also case-insensitive and splits letters from punctuation, plain words reuse their stems' ids.
    """

    def __init__(
        self, definition: str, max_known_words: int = MAX_CACHED_WORDS
    ) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._max_known_words = max_known_words
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probe_ids, separator_ids, *ids_per_word = self._ids_of(
            [_PROBE_TEXT, _SEPARATOR, *_PROBE_TEXT.split()]
        )
        self.goes_by_word = (
            probe_ids == sum(ids_per_word, []) and len(separator_ids) == 1
        )
        self._separator = separator_ids
        self._spellings = _spellings(self._tokenizer) if self.goes_by_word else None
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _EMPTY_IDS.type)

    @property
    def largest_id(self) -> int:
        """The largest token id in the vocabulary."""
        return max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text. Null texts produce empty arrays."""
        if not self.goes_by_word:
            strings = texts.fill_null("").to_pylist()
            return [np.array(self._ids_of([text])[0], np.uint32) for text in strings]
        # Each call needs larger arrays than the last, and Arrow would never release the old memory.
        pa.default_memory_pool().release_unused()
        words = Words(texts)
        vocabulary, codes = words.encoded()
        lookup_ids = self._looked_up_by_stem if self._spellings else self._looked_up
        _, offsets, ids = lookup_ids(vocabulary.cast(pa.string())).take(codes).buffers()
        offsets = (
            np.frombuffer(offsets, np.int64, len(codes) + 1)[words.offsets]
            // _ID_DTYPE.itemsize
        )
        return np.split(np.frombuffer(ids, _ID_DTYPE, offsets[-1]), offsets[1:-1])

    def _looked_up_by_stem(self, vocabulary: pa.Array) -> pa.Array:
        """Like :meth:`_looked_up`, but look up each plain word's stem and suffix separately."""
        suffixes = pc.utf8_ltrim(vocabulary, _LETTERS)
        is_plain = pc.equal(pc.ascii_ltrim(suffixes, _PUNCTUATION), "")
        stems = pc.if_else(
            is_plain,
            pc.ascii_lower(pc.ascii_rtrim(vocabulary, _PUNCTUATION)),
            vocabulary,
        )
        parts = pa.concat_arrays(
            [stems, pc.if_else(is_plain, suffixes, "")]
        ).dictionary_encode()
        ids = self._looked_up(parts.dictionary).take(parts.indices)
        return pc.binary_join_element_wise(
            ids[: len(stems)], ids[len(stems) :], _EMPTY_IDS
        )

    def _looked_up(self, vocabulary: pa.Array) -> pa.Array:
        """Return the token ids of each distinct word as bytes, encoding any cache misses."""
        if len(self._words) > self._max_known_words:
            retained = slice(self._max_known_words // 8)
            self._words, self._ids = self._words[retained], self._ids[retained]
        vocab_indices = pc.index_in(self._words, vocabulary).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(vocab_indices >= 0)
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[cache_hits]] = cache_hits
        cache_misses = np.flatnonzero(cache_indices < 0)
        is_stem = np.zeros(len(cache_misses), bool)
        if self._spellings:
            matches = pc.match_substring_regex(
                vocabulary.take(cache_misses), f"^[{_LETTERS}]+$"
            )
            is_stem = matches.to_numpy(zero_copy_only=False)

        words, ids = [self._words], [self._ids]
        for indices, encode in (cache_misses[is_stem], self._encode_stems), (
            cache_misses[~is_stem],
            self._encode_words,
        ):
            cache_indices[indices] = sum(map(len, words)) + np.arange(len(indices))
            words.append(vocabulary.take(indices))
            batches = slice_batches_by_size(
                [pa.record_batch({"word": words[-1]})], "word", _BYTES_PER_CALL
            )
            ids.extend(encode(batch["word"]) for batch in batches)
        self._words, self._ids = pa.concat_arrays(words), pa.concat_arrays(ids)
        return self._ids.take(cache_indices)

    def _encode_stems(self, stems: pa.Array) -> pa.Array:
        """Encode stems directly with the model, in a third of the full tokenizer pipeline's time."""
        normalized = " ".join(stems.to_numpy(zero_copy_only=False)).translate(
            self._spellings
        )
        tokens = list(map(self._tokenizer.model.tokenize, normalized.split(" ")))
        return _to_binary_array(
            [token.id for stem_tokens in tokens for token in stem_tokens],
            list(map(len, tokens)),
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words as one string for speed, or individually if any contains the separator."""
        strings = words.to_numpy(zero_copy_only=False).tolist()
        ids = np.array(
            self._ids_of([f" {_SEPARATOR} ".join(["", *strings, ""])])[0], np.uint32
        )
        is_separator = ids == self._separator
        if is_separator.sum() != len(strings) + 1:
            ids_per_word = self._ids_of(strings)
            return _to_binary_array(
                [token_id for word_ids in ids_per_word for token_id in word_ids],
                list(map(len, ids_per_word)),
            )
        return _to_binary_array(
            ids[~is_separator], np.diff(np.flatnonzero(is_separator)) - 1
        )

    def _ids_of(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


def _to_binary_array(ids: ArrayLike, counts: ArrayLike) -> pa.Array:
    """Split the flat ``ids`` into runs of lengths ``counts`` and pack each as one binary value."""
    buffers = map(
        pa.py_buffer,
        (lengths_to_offsets(counts) * _ID_DTYPE.itemsize, np.asarray(ids, _ID_DTYPE)),
    )
    return pa.Array.from_buffers(_EMPTY_IDS.type, len(counts), [None, *buffers])


def _spellings(tokenizer: Tokenizer) -> list[str] | None:
    """Build a translation table from each letter's code point to its normalized model input.

    Returns None unless stems reach the model unsplit and normalized letter by letter, regardless
    of case or punctuation suffix.
    """

    def pre_tokenize(text: str) -> list[str]:
        text = tokenizer.normalizer.normalize_str(text)
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return None
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if not all(token.content.strip(_LETTERS + _PUNCTUATION) for token in added_tokens):
        return None
    translation_table = [
        "".join(pre_tokenize(c)) if c in _LETTERS else c for c in map(chr, range(0x100))
    ]
    all_pairs = "".join(map("".join, product(_LETTERS, repeat=2)))
    for stem, suffix in [(all_pairs, _PUNCTUATION), *product(_LETTERS, _PUNCTUATION)]:
        if pre_tokenize(stem + suffix) != [
            stem.lower().translate(translation_table),
            *pre_tokenize(suffix),
        ]:
            return None
    return translation_table
