"""Fast exact token ids for a BPE tokenizer that never joins text across white space.

Texts repeat words, so the ids of each word are kept and a text's ids are joined
from them. Most unseen words are plain letters with closing punctuation; they go
straight to the BPE model, all others through the whole tokenizer.
"""

from __future__ import annotations

import re
from struct import Struct

from tokenizers import Tokenizer

#: Entries a cache starts anew at; it keeps those it had before, so twice as many at most.
CACHED_WORDS = 400_000

_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_PLAIN = re.compile(rf"([{_LETTERS}]+)([.,:;!?\"()|*$%&#]*)")
_IDS = [Struct(f"<{n}I") for n in range(64)]


class _Recent(dict):
    """A cache of bounded size: unknown keys are made by ``make`` or taken from the older half."""

    def __init__(self, make) -> None:
        super().__init__()
        self._make = make
        self._older: dict = {}

    def __missing__(self, key):
        value = self._older.get(key)
        if value is None:
            value = self._make(key)
        if len(self) >= CACHED_WORDS:
            self._older = dict(self)
            self.clear()
        self[key] = value
        return value


class WordEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids.

    The tokenizer must be one that lower-cases, drops white space and splits
    letters from other characters before applying byte-level BPE.
    """

    def __init__(self, tokenizer_file: str) -> None:
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._model = self._tokenizer.model
        split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        self._byte_names = str.maketrans({c: split(c)[0][0] for c in _LETTERS})
        self._words = _Recent(self._encode_word)
        self._letters = _Recent(self._encode_letters)
        self._others = _Recent(self._encode_whole)

    def _encode_whole(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return Struct(f"<{len(ids)}I").pack(*ids)

    def _encode_letters(self, letters: str) -> bytes:
        ids = [t.id for t in self._model.tokenize(letters.translate(self._byte_names))]
        return (_IDS[len(ids)] if len(ids) < len(_IDS) else Struct(f"<{len(ids)}I")).pack(*ids)

    def _encode_word(self, word: bytes) -> bytes:
        text = word.decode()
        plain = _PLAIN.fullmatch(text.lower())
        if not plain:
            return self._others[text]
        letters, marks = plain.groups()
        return self._letters[letters] + self._others[marks] if marks else self._letters[letters]

    def encode_text(self, text: str | None) -> bytes:
        """All ids of a text, four bytes each; none for an empty or missing text."""
        return b"".join(map(self._words.__getitem__, (text or "").encode().split()))
