"""Published tokenizer files, ready for use inside tasks.

The driver reads a file once and its content travels with the tasks, so executors
need no copy of it.
"""

from __future__ import annotations

import itertools
import json
import os
import re
from collections.abc import Callable
from typing import TypeVar

import numpy as np
import sentencepiece
import tiktoken
import tokenizers
from tokenizers import Tokenizer, pre_tokenizers

from candlewick._shipping import ship_with_tasks

#: What byte-level tokenizers split a text into before they merge bytes.
BYTE_LEVEL_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: What a lower-casing tokenizer splits an ASCII word into, and what marks a part's last token.
WORD_PARTS, WORD_END = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+"), "</w>"
#: Words that need no clean-up; those with a bracket could hold a special token.
PLAIN_WORD = re.compile(r"[!-;=-~]+")
#: Ids of distinct words that a worker remembers before it starts afresh.
KNOWN_IDS = 1 << 23


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file in ``folder``, by default that of TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


T = TypeVar("T")


def _once(make: Callable[[bytes], T], content: bytes) -> T:
    """``make(content)``, made once per worker: workers outlive tasks, but this module comes anew
    with every task, so what it loads is kept on an installed one."""
    held = vars(tokenizers).setdefault("_loaded_files", {})
    if held.get(make.__name__, (b"",))[0] != content:
        held[make.__name__] = content, make(content)
    return held[make.__name__][1]


class _Numbers(dict):
    """Numbers keys in the order in which they are first asked for."""

    def __missing__(self, key: bytes) -> int:
        self[key] = number = len(self)
        return number


class WordTokenizer:
    """A lower-casing tokenizer with word ends, run once per distinct word.

    Its tokens never cross white space. Words of printable ASCII skip its text
    clean-up: they are split here and go to its merges many at a time.
    """

    def __init__(self, content: bytes):
        self.tokenizer = Tokenizer.from_str(content.decode())
        self.merges = Tokenizer(self.tokenizer.model)
        self.merges.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[number for token, number in vocabulary.items() if token.endswith(WORD_END)]] = True
        self._forget()

    def _forget(self) -> None:
        self.numbers = _Numbers()
        self.ids, self.first = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self) -> None:
        new = [w.decode() for w in itertools.islice(self.numbers, len(self.first) - 1, None)]
        plain = [PLAIN_WORD.fullmatch(w) is not None for w in new]
        parts = [WORD_PARTS.findall(w.lower()) for w, p in zip(new, plain, strict=True) if p]
        text = " ".join(itertools.chain.from_iterable(parts))
        quick = np.array(self.merges.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
        ends = np.append(0, np.flatnonzero(self.last[quick]) + 1)[np.cumsum([0, *map(len, parts)])]
        slow = [e.ids for e in self.tokenizer.encode_batch_fast(
            [w for w, p in zip(new, plain, strict=True) if not p], add_special_tokens=False)]
        sizes, plain = np.empty(len(new), np.int64), np.array(plain, bool)
        sizes[plain], sizes[~plain] = np.diff(ends), [len(ids) for ids in slow]
        ids = np.empty(sizes.sum(), np.uint32)
        of_plain = np.repeat(plain, sizes)
        ids[of_plain], ids[~of_plain] = quick, list(itertools.chain.from_iterable(slow))
        self.ids = np.concatenate([self.ids, ids])
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(sizes)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and how many each text has."""
        if len(self.ids) > KNOWN_IDS:
            self._forget()
        words, counts = [], []
        for text in texts:
            found = text.encode().split()
            words += found
            counts.append(len(found))
        numbers = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        if len(self.numbers) >= len(self.first):
            self._learn()
        sizes = np.diff(self.first)[numbers]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.first[numbers] - ends[:-1], sizes)]
        return ids, np.diff(ends[np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])])


def word_tokenizer(content: bytes) -> WordTokenizer:
    """The tokenizer of this file, with the words that this worker has met."""
    return _once(WordTokenizer, content)


def _byte_of_character() -> dict[str, int]:
    """Byte-level files write printable bytes as themselves and the others, in order, from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _byte_level(content: bytes) -> tuple[tiktoken.Encoding, list[bytes]]:
    byte = _byte_of_character()
    model = json.loads(content)["model"]
    merged = {w for m in model["merges"] for w in ["".join(m if isinstance(m, list) else m.split(" "))]}
    ranks = {bytes(byte[c] for c in token): number for token, number in model["vocab"].items()
             if len(token) == 1 or token in merged}
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, number in ranks.items():
        tokens[number] = token
    return tiktoken.Encoding("file", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}), tokens


def byte_level(content: bytes) -> tuple[tiktoken.Encoding, list[bytes]]:
    """An encoder for a byte-level file, and the bytes of each id. Special tokens' strings
    are plain text to it. In such files an id is also the rank of its merge."""
    return _once(_byte_level, content)


def _pieces(content: bytes) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes]]:
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    tokens = [bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i)
              else model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.get_piece_size())]
    return model, tokens


def pieces(content: bytes) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes]]:
    """An encoder for a piece file, and the bytes of each id."""
    return _once(_pieces, content)


ship_with_tasks(__name__)
