"""Token ids of whole texts with a public vocabulary file, one word at a time.

The vocabulary drops white space and never joins what it separates, so a text's
ids are the ids of its words. Words repeat: each is encoded once per process.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from changeloom.llm.word_table import WordTable, words_of

VOCABULARY = "word_bpe_49k.json"
END_ID = 1

_encoders: dict[str, "TextEncoder"] = {}


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary's file in ``folder``, which defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def encoder(vocabulary: bytes) -> "TextEncoder":
    """This process's encoder for a vocabulary file's content."""
    key = str(hash(vocabulary))
    if key not in _encoders:
        _encoders[key] = TextEncoder(vocabulary)
    return _encoders[key]


class TextEncoder:
    """Encodes batches of texts; each text's ids end with ``END_ID``."""

    def __init__(self, vocabulary: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.whole = Tokenizer.from_buffer(vocabulary)
        if self.whole.encode("a b\n.", add_special_tokens=False).ids != sum(
                (self.whole.encode(w, add_special_tokens=False).ids for w in ("a", "b", ".")), []):
            raise ValueError("the vocabulary keeps white space, so words can't be encoded apart")
        self.letters = _Letters(pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False))
        self.words = WordTable(self._encode, "I", [END_ID])

    def _encode(self, words: list[str]) -> Iterator[list[int]]:
        model = self.whole.model
        for word in words:
            mark = word[-1] if word[-1] in ".,;:" else ""
            bare = word[:-1].lower() if mark else word.lower()
            if bare.isascii() and bare.isalpha():  # a run of letters is never split beforehand
                ids = [t.id for t in model.tokenize(bare)]
            elif bare.isalpha() and "\u03a3" not in word and is_normalized("NFC", word):
                ids = [t.id for t in model.tokenize(bare.translate(self.letters))]
            else:
                yield self.whole.encode(word, add_special_tokens=False).ids
                continue
            if mark:
                ids.extend(t.id for t in model.tokenize(mark))
            yield ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a string array without nulls, and each text's bounds in them."""
        bounds, words = words_of(texts)
        numbers = np.insert(self.words.look_up(words), bounds[1:], 0)  # entry 0 ends a text
        ids, at = self.words.values_of(numbers)
        return ids, np.concatenate([np.zeros(1, np.int64), at[bounds[1:] + np.arange(1, len(bounds))]])


class _Letters(dict):
    """How the vocabulary spells the bytes of each character, for str.translate."""

    def __init__(self, spell: pre_tokenizers.PreTokenizer):
        self.spell = spell

    def __missing__(self, code: int) -> str:
        self[code] = self.spell.pre_tokenize_str(chr(code))[0][0]
        return self[code]
