"""Encode texts as token ids using a vocabulary file from the `tokenizers` library."""

import functools
import os
import re
import string
from array import array
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from holdshort.llm.words import Words

# Token ids are passed between operators as binary columns packed with this dtype.
ID_TYPE = np.dtype("<u4")
# Bytes of text to encode at once.
SLICE_BYTES = 4 << 20
# Size limit of each worker's word cache; above it, the least frequently used words are evicted.
_MEMORY_BYTES = 16 << 20

# A plain word is Latin letters followed by optional trailing punctuation.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = ".,;:!?)#$%&*"
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([{_PUNCTUATION}]*)")
_PROBE = f" It's 12\tp.m.\n\nAll  (Été)\x0bgates\x0cclose,\r\nnow ! {_LETTERS}{_PUNCTUATION} "


@dataclass(frozen=True)
class Encoder:
    """A tokenizer definition and its end-of-document id, serialised to executors with the job."""

    definition: str = field(repr=False)
    end_id: int

    @classmethod
    def from_file(cls, name: str, end_id: int, folder: str | None = None) -> "Encoder":
        """Load a vocabulary file from `folder`, which defaults to $TOKENIZER_DIR."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        return cls(path.read_text(encoding="utf-8"), end_id)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text lengths, appending `end_id` to each text.

        No other special token is added. A null or empty text encodes to just `end_id`.
        """
        ids, lengths = _load_tokenizer(self.definition).encode(texts.fill_null(""))
        return (
            np.insert(ids.astype(ID_TYPE), np.cumsum(lengths), self.end_id),
            lengths + 1,
        )


class _CachingTokenizer:
    """A tokenizer with two fast paths, each enabled only if it preserves the ids of a probe text.

    If the tokenizer discards whitespace, each distinct word is encoded once and cached. If it also
    normalises and pre-tokenizes plain words character by character, those are mapped through a
    translation table and passed directly to its model, which is several times faster.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._merge = tokenizer.model.tokenize
        self._spelling = None
        expected = self._whole(_PROBE)
        words = pa.array(_PROBE.split())
        self._by_word = self._ids(words).flatten().to_pylist() == expected
        if self._by_word and tokenizer.normalizer and tokenizer.pre_tokenizer:
            self._spelling = [self._spelled(chr(code)) for code in range(0x100)]
            if self._ids(words).flatten().to_pylist() != expected:
                self._spelling = None
        self._known = pa.array([], pa.string())
        self._known_ids = self._ids(self._known)
        self._uses = np.zeros(0, np.float32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self._by_word:
            encoded = self._ids(texts)
            return (
                encoded.flatten().to_numpy(),
                encoded.value_lengths().to_numpy().astype(np.int64),
            )
        words = Words.of(texts)
        encoded = self._recall(words.vocabulary.cast(pa.string()))
        return encoded.take(words.codes).flatten().to_numpy(), words.total(
            encoded.value_lengths()
        )

    def _recall(self, vocabulary: pa.Array) -> pa.Array:
        """Look up the token ids of distinct words, encoding and caching any cache misses."""
        if self._known.nbytes + self._known_ids.nbytes > _MEMORY_BYTES:
            self._forget_rarest()
        hits = pc.index_in(self._known, value_set=vocabulary)
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[hits.drop_null().to_numpy()] = pc.indices_nonzero(
            hits.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        uncached_words = vocabulary.take(misses)
        self._known_ids = pa.concat_arrays([self._known_ids, self._ids(uncached_words)])
        self._known = pa.concat_arrays([self._known, uncached_words])
        self._uses = np.pad(self._uses, (0, len(misses)))
        self._uses[cache_indices] += 1
        return self._known_ids.take(cache_indices)

    def _forget_rarest(self) -> None:
        """Evict the least frequently used words to free space, then decay the usage counts."""
        order = np.argsort(-self._uses, kind="stable")
        lengths = (
            pc.binary_length(self._known).to_numpy(),
            self._known_ids.value_lengths(),
        )
        # An entry's size is its word bytes, its token ids and one offset in each of the two arrays.
        sizes = lengths[0] + ID_TYPE.itemsize * (lengths[1].to_numpy() + 2)
        retained = np.sort(order[np.cumsum(sizes[order]) <= 0.7 * _MEMORY_BYTES])
        self._known, self._known_ids = self._known.take(retained), self._known_ids.take(
            retained
        )
        self._uses = 0.9 * self._uses[retained]

    def _ids(self, texts: pa.Array) -> pa.Array:
        ids = array("I")
        offsets = array("i", [0])
        tokenize = self._merge
        char_map = self._spelling
        for text in texts.to_numpy(zero_copy_only=False):
            if char_map and (word_match := _PLAIN_WORD.fullmatch(text)):
                for part in filter(None, word_match.groups()):
                    ids.fromlist(
                        [token.id for token in tokenize(part.translate(char_map))]
                    )
            else:
                ids.fromlist(self._whole(text))
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(ids))

    def _whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _spelled(self, character: str) -> str:
        normalised = self._tokenizer.normalizer.normalize_str(character)
        return "".join(
            part
            for part, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(normalised)
        )


_load_tokenizer = functools.lru_cache(maxsize=1)(_CachingTokenizer)
