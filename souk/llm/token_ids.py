"""Token ids of whole texts, exactly as the tokenizers library gives them.

Words recur, so texts are encoded several at a time, each distinct word of
theirs once, and workers remember the ids of words. Words are runs between
ASCII white space, where the tokenizer drops the white space and never joins
across it.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

VOCABULARY = "word_bpe_49k.json"
# Distinct words remembered per worker process. When so many are new, those not
# seen since the last time are forgotten. Workers stay alive for later jobs, and
# this memory with them: up to about 70 MB.
REMEMBERED = 200_000
# Longer runs hardly recur and are not remembered. Languages written without
# spaces have whole paragraphs in one run.
LONGEST = 64
PUNCTUATION = b".,;:!?*%$&#|)"
# Bytes of text encoded at a time, or one text if that is longer.
AT_ONCE = 1 << 22
# Up to here, letters have one composed form and one lower-case letter each.
LAST_LATIN = "\u024f"

_encoders: dict[str, WordEncoder] = {}


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


class WordEncoder:
    """Encodes texts with a tokenizer that lower-cases and drops white space."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        # Taken once: each access to ``tokenizer.model`` makes a new object.
        self.model = self.tokenizer.model
        spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        # Some of these letters have a lower-case form beyond the last one.
        lower = "".join(map(chr, range(0x80, ord(LAST_LATIN) + 1))).lower()
        self.bytes_as_letters = {ord(letter): spell(letter)[0][0] for letter in lower}
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    @classmethod
    def shared(cls, path: str) -> WordEncoder:
        """The encoder of this worker process, kept between tasks."""
        if path not in _encoders:
            _encoders[path] = cls(path)
        return _encoders[path]

    def _kept(self, key: bytes) -> bytes | None:
        ids = self.known.get(key)
        if ids is None and (ids := self.older.get(key)) is not None:
            self._keep(key, ids)
        return ids

    def _keep(self, key: bytes, ids: bytes) -> None:
        if len(key) <= LONGEST:
            if len(self.known) >= REMEMBERED:
                self.older, self.known = self.known, {}
            self.known[key] = ids

    def _letters(self, text: str) -> bytes | None:
        """Ids of a run of letters, which is one unit of the vocabulary's merge rules; None for other texts."""
        if not text.isalpha() or not (text.isascii() or max(text) <= LAST_LATIN) or len(lower := text.lower()) != len(text):
            return None
        if not lower.isascii():
            lower = lower.translate(self.bytes_as_letters)
        return array("I", [token.id for token in self.model.tokenize(lower)]).tobytes()

    def lookup(self, word: bytes) -> bytes:
        """Ids of a word.

        Runs of letters are remembered without capitals and the punctuation
        behind them, other words whole and with a space, so that neither is
        taken for the other.
        """
        stem = word.rstrip(PUNCTUATION)
        key = stem.lower()
        ids = self.known.get(key) or self._kept(key)
        if ids is None and (ids := self._letters(stem.decode("utf-8", "replace"))) is not None:
            self._keep(key, ids)
        if ids is not None:
            return ids if len(stem) == len(word) else ids + self._other(word[len(stem) :])
        return self._other(word)

    def _other(self, word: bytes) -> bytes:
        ids = self._kept(word + b" ")
        if ids is None:
            ids = array("I", self.tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids).tobytes()
            self._keep(word + b" ", ids)
        return ids

    def encode_all(self, texts: pa.Array) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; NULL has none."""
        ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        starts = np.unique(ends // AT_ONCE, return_index=True)[1].tolist()
        for start, end in zip(starts, [*starts[1:], len(texts)], strict=True):
            words = pc.ascii_split_whitespace(texts[start:end].fill_null(""))
            each = words.flatten().dictionary_encode()
            distinct = each.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
            ids = pa.array([self.lookup(word) for word in distinct], pa.large_binary()).take(each.indices)
            joined = pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), pa.scalar(b"", pa.large_binary())).to_pylist()
            del words, each, distinct, ids
            yield from joined
        # Arrow holds on to freed memory, and workers stay alive for later jobs.
        pa.default_memory_pool().release_unused()

    def encode(self, text: str | None) -> bytes:
        """Ids of one text, as ``encode_all`` gives them."""
        return next(self.encode_all(pa.array([text], pa.string())))
