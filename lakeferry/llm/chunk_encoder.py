"""Run a `tokenizers` tokenizer over Arrow batches, encoding each distinct word only once."""

import os
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lakeferry.llm.arrays import as_lists, from_bytes, utf8_bytes

_CACHE_BYTES = 32 << 20
_CHUNKS_PER_CALL = 1024
# Latin, Greek and Cyrillic letters lie below this code point. Unicode normalization never composes two of them.
_ALPHABETS_END = 0x530

_IS_ASCII_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))


def vocabulary_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class ChunkEncoder:
    """Caching encoder that produces the same ids as tokenizing whole texts, several times faster.

    Texts are split into chunks before whitespace, full stops and commas. This is exact for tokenizers that
    pre-tokenize runs of letters with at most one leading space, add no prefix to a text, and have only
    markers like `<|end|>` as added tokens, as byte-level and end-of-word BPE do. Token ids are cached per
    chunk; once the cache exceeds `cache_bytes`, the least frequently used half is evicted.
    """

    def __init__(self, tokenizer: Tokenizer, cache_bytes: int = _CACHE_BYTES):
        self._tokenizer = tokenizer
        self._spelling = _build_translation_table(tokenizer)
        self._plain_word = f"^ ?[{''.join(map(chr, self._spelling)).strip()}]+$"
        self._cache_bytes = cache_bytes
        self._chunks = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.int32)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, without adding special tokens. Texts must not be null."""
        data, text_offsets = utf8_bytes(texts)
        chunk_offsets = _find_chunk_boundaries(data, text_offsets)
        chunks = from_bytes(pa.string(), data, chunk_offsets).dictionary_encode()
        ids_per_chunk = self._ids_of(chunks.dictionary).take(chunks.indices)
        return pa.ListArray.from_arrays(
            ids_per_chunk.offsets.take(np.searchsorted(chunk_offsets, text_offsets)),
            ids_per_chunk.values,
        )

    def _ids_of(self, chunks: pa.StringArray) -> pa.ListArray:
        if self._chunks.nbytes + self._ids.nbytes > self._cache_bytes:
            retained = np.argsort(-self._uses, kind="stable")[: len(self._uses) // 2]
            self._chunks, self._ids, self._uses = (
                self._chunks.take(retained),
                self._ids.take(retained),
                self._uses[retained] // 2,
            )

        input_indices = (
            pc.index_in(self._chunks, value_set=chunks).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        self._uses[hits] += 1
        cache_indices = np.full(len(chunks), -1)
        cache_indices[input_indices[hits]] = hits

        misses = np.flatnonzero(cache_indices < 0)
        is_plain = pc.match_substring_regex(
            chunks.take(misses), self._plain_word
        ).to_numpy(zero_copy_only=False)
        encoded = [
            tokenize(
                chunks.take(indices[start : start + _CHUNKS_PER_CALL])
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            for indices, tokenize in (
                (misses[is_plain], self._plain_ids),
                (misses[~is_plain], self._other_ids),
            )
            for start in range(0, len(indices), _CHUNKS_PER_CALL)
        ]
        misses = np.concatenate([misses[is_plain], misses[~is_plain]])
        cache_indices[misses] = len(self._chunks) + np.arange(len(misses))
        self._chunks = pa.concat_arrays([self._chunks, chunks.take(misses)])
        self._ids = pa.concat_arrays([self._ids, *encoded])
        self._uses = np.concatenate([self._uses, np.zeros(len(misses), np.int32)])
        return self._ids.take(cache_indices)

    def _plain_ids(self, words: list[str]) -> pa.ListArray:
        """Encode letter-only words directly with the model. They need no pre-tokenization, and this is 5x faster."""
        tokenize = self._tokenizer.model.tokenize
        ids = []
        counts = []
        for word in words:
            tokens = tokenize(word.translate(self._spelling))
            ids += [token.id for token in tokens]
            counts.append(len(tokens))
        return as_lists(np.array(ids, np.int32), np.array(counts))

    def _other_ids(self, chunks: list[str]) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            chunks, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(chunks)
        )
        return as_lists(np.array(encoding.ids, np.int32), counts)


def _build_translation_table(tokenizer: Tokenizer) -> dict[int, str]:
    """Map a leading space, and each letter that does not split a word, to its normalized, pre-tokenized form."""

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    table = {ord(" "): pre_tokenize(" a")[0].removesuffix("a")}
    for letter in filter(str.isalpha, map(chr, range(_ALPHABETS_END))):
        word, *rest = pre_tokenize(f"a{letter}a")
        if not rest:
            table[ord(letter)] = word[1:-1]
    return table


def _find_chunk_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split `data` into chunks.

    Splits occur at text boundaries and before spaces adjacent to a visible ASCII character, newlines that
    follow one, and any `.` or `,` that follows an ASCII letter.
    """
    is_visible = (data > 0x20) & (data < 0x7F)
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (is_space[1:] | (data[1:] == ord("\n")))
    is_boundary[:-2] |= is_space[:-1] & is_visible[1:]
    before_punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    is_boundary[before_punctuation[_IS_ASCII_LETTER[data[before_punctuation]]] + 1] = (
        True
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
