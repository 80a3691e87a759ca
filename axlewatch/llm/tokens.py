"""Encode texts as token ids using a ``tokenizers`` vocabulary file."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from axlewatch.llm.words import Words, lengths_to_offsets

_REMEMBERED_WORDS = 700_000
_WORDS_PER_CALL = 512
_WORD_SEPARATOR = "\n"


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory``, by default the ``TOKENIZER_DIR`` environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name


class TextEncoder:
    """Encodes full texts. Special tokens are not added, and any that appear in the input are treated as plain text."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def __reduce__(self) -> tuple:
        return type(self), (self._definition,)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all ``texts`` and the start offset of each text."""
        ids_per_text = [self._ids(text) for text in texts.to_pylist()]
        return np.concatenate(ids_per_text), lengths_to_offsets(
            [len(ids) for ids in ids_per_text]
        )

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.uint32,
        )


class WordEncoder(TextEncoder):
    """Produces the same ids several times faster, for tokenizers that drop whitespace and never merge across it.

    Such tokenizers encode words independently, so each distinct word is encoded once and then read from a cache.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        self._tokenizer.add_tokens([AddedToken(_WORD_SEPARATOR, normalized=False)])
        self._words = pa.array([], pa.large_string())
        self._word_ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.split(texts)
        encoded = self._look_up(words.vocabulary.cast(pa.large_string())).take(
            words.codes
        )
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()[words.offsets]

    def _look_up(self, words: pa.Array) -> pa.Array:
        indices = pc.index_in(self._words, words)
        cached_indices = indices.drop_null().to_numpy()
        is_uncached = np.ones(len(words), bool)
        is_uncached[cached_indices] = False
        uncached = words.filter(is_uncached)
        batches = [
            uncached[start : start + _WORDS_PER_CALL]
            for start in range(0, len(uncached), _WORDS_PER_CALL)
        ]
        word_ids = pa.concat_arrays(
            [
                self._word_ids.filter(indices.is_valid()),
                *map(self._encode_words, batches),
            ]
        )
        # Frequent words tend to appear early, so cache the first words seen and never evict them.
        if remaining_capacity := _REMEMBERED_WORDS - len(self._words):
            self._words = pa.concat_arrays(
                [self._words, uncached.slice(0, remaining_capacity)]
            )
            self._word_ids = pa.concat_arrays(
                [
                    self._word_ids,
                    word_ids.slice(len(cached_indices), remaining_capacity),
                ]
            )
        return word_ids.take(
            np.argsort(np.concatenate([cached_indices, np.flatnonzero(is_uncached)]))
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        ids = self._ids(
            _WORD_SEPARATOR.join(words.to_numpy(zero_copy_only=False)) + _WORD_SEPARATOR
        )
        is_separator = ids == self._tokenizer.token_to_id(_WORD_SEPARATOR)
        end_offsets = np.flatnonzero(is_separator) - np.arange(len(words))
        return pa.LargeListArray.from_arrays(
            np.concatenate([[0], end_offsets]), ids[~is_separator]
        )
