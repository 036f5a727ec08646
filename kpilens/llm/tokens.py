"""Public tokenizers with a cache per word, since a corpus repeats most of its words."""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Callable
from functools import cached_property
from struct import pack

import numpy as np
import regex
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

#: Words kept per generation of a cache; two generations live in each Python worker.
CACHE_WORDS = 250_000

#: The split pattern of byte-level BPE.
_SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: The same pieces, with possessive repeats, which are faster.
_FAST_SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
#: Unicode white space.
_BLANK = "\t-\r \x85\xa0  -     　"
#: White space and what follows it: a word of Latin letters before white space or ASCII punctuation, or all up
#: to the next white space.  Byte-level BPE never joins text across such a border.
_PIECE = re.compile(f"[{_BLANK}]*(?:[A-Za-zÀ-ÖØ-öø-ɏ]+(?=[{_BLANK}!-/:-@[-`{{-~]|$)|[^{_BLANK}]+)|[{_BLANK}]+")


class WordCache(dict):
    """Words to encoded bytes; when full, only words met again stay."""

    def __init__(self, encode: Callable[[str], bytes], size: int = CACHE_WORDS):
        super().__init__()
        self.encode, self.size, self.old = encode, size, {}

    def __missing__(self, word: str) -> bytes:
        found = self.old.get(word)
        if found is None:
            found = self.encode(word)
        if len(self) >= self.size:
            self.old = dict(self)
            self.clear()
        self[word] = found
        return found


def _byte_letters() -> dict[int, str]:
    """Byte-level BPE writes printable bytes as themselves and the others as letters from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class TextEncoder:
    """Ids of whole texts under a tokenizer file, as little-endian unsigned 32-bit integers.

    Gives the same ids as the tokenizer's own ``encode`` without special tokens.
    Plain byte-level BPE goes word by word through a cache; any other tokenizer,
    and texts that spell a special token, are encoded whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        spec = json.loads(self.tokenizer.to_str())
        split = spec.get("pre_tokenizer") or {}
        self.by_word = split.get("type") == "ByteLevel" and split.get("use_regex") and not split.get("add_prefix_space") and not spec.get("normalizer")
        self.special = [t["content"] for t in spec.get("added_tokens", [])]
        self.letters = _byte_letters()
        self.cache = WordCache(self._word)

    def _word(self, piece: str) -> bytes:
        model = self.tokenizer.model
        parts = (part.encode().decode("latin-1").translate(self.letters) for part in _SPLIT.findall(piece))
        ids = [token.id for part in parts for token in model.tokenize(part)]
        return pack(f"<{len(ids)}I", *ids)

    def __call__(self, text: str) -> bytes:
        if self.by_word and not any(s in text for s in self.special):
            return b"".join(map(self.cache.__getitem__, _PIECE.findall(text)))
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


class TokenCounter:
    """The ids that ``TextEncoder`` gives a text, or their number, at about half its cost.

    ``ranks`` is the rank file of the byte-level BPE in the tokenizer file ``path``.
    """

    def __init__(self, path: str, ranks: str):
        self.path = path
        with open(ranks, "rb") as lines:
            tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        special = {t["content"]: t["id"] for t in json.loads(Tokenizer.from_file(path).to_str()).get("added_tokens", [])}
        self.model = tiktoken.Encoding("counter", pat_str=_FAST_SPLIT, mergeable_ranks=tokens, special_tokens=special)

    @cached_property
    def whole(self) -> TextEncoder:
        return TextEncoder(self.path)

    def ids(self, text: str) -> np.ndarray:
        try:
            return self.model.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # white space too long for the split pattern's stack
            return np.frombuffer(self.whole(text), "<u4")

    def __call__(self, text: str) -> int:
        return len(self.ids(text))


class PieceEncoder:
    """Ids of single words under a sentencepiece model."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.is_byte = np.array([self.model.is_byte(i) for i in range(self.model.get_piece_size())])
        self.cache = WordCache(lambda word: np.array(self.model.encode(word, num_threads=1), "<u4").tobytes())

    def __call__(self, words: list[str]) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.cache.__getitem__, words)), "<u4")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a public tokenizer, in ``folder`` or the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
