"""Token ids of many texts at once, equal to those of a public word-end BPE tokenizer file."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

from snapmart.llm.text import byte_sums, of_documents, ranges, span_hash, split_words

# The tokenizer's own pattern for the pieces of a lower-case text.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
# Words whose lower case and composed form are beyond doubt; others go through the tokenizer itself.
PLAIN = regex.compile(r"[\x21-\x7e\xa1-ɏ]+")
MOST_WORDS = 1_500_000
END = b"\0"


def _byte_of_symbol() -> dict[str, int]:
    """Byte-level BPE writes printable bytes as themselves and the others as characters from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordTokens:
    """Encodes each distinct word once and remembers it, since words repeat far more often than texts."""

    def __init__(self, path: str):
        self.whole = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        special = {t.content for t in self.whole.get_added_tokens_decoder().values()}
        symbols = _byte_of_symbol()
        ranks = {}
        for token, rank in vocabulary.items():
            if token not in special:
                core = token.removesuffix("</w>")
                ranks[bytes(symbols[c] for c in core) + END * (core != token)] = rank
        self.fast = tiktoken.Encoding("words", pat_str=r"[^\x00]*\x00", mergeable_ranks=ranks, special_tokens={})
        self.closes = np.zeros(max(ranks.values()) + 1, bool)
        self.closes[[rank for token, rank in ranks.items() if token.endswith(END)]] = True
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.start, self.count = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint32)

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words one after the other, and how many each has."""
        plain = [PLAIN.fullmatch(w) is not None and "<|" not in w for w in words]
        pieces = [PIECES.findall(w.lower()) if p else [] for w, p in zip(words, plain)]
        text = "".join(x + "\0" for p in pieces for x in p)
        ids = self.fast.encode_to_numpy(text, disallowed_special=()).astype(np.uint32) if text else np.empty(0, np.uint32)
        ends = np.r_[0, np.flatnonzero(self.closes[ids]) + 1]
        count = np.diff(ends[np.r_[0, np.cumsum([len(p) for p in pieces])]])
        if not all(plain):
            odd = [i for i, p in enumerate(plain) if not p]
            parts = np.split(ids, np.cumsum(count)[:-1])
            for i, found in zip(odd, self.whole.encode_batch([words[i] for i in odd], add_special_tokens=False)):
                parts[i] = np.array(found.ids, np.uint32)
            ids, count = np.concatenate(parts), np.array([len(p) for p in parts])
        return ids, count

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all documents one after the other, and where each document's start."""
        words = split_words(data, offsets)
        hashes, first, same = np.unique(span_hash(byte_sums(data), words.start, words.end), return_index=True, return_inverse=True)
        if len(self.hashes) + len(hashes) > MOST_WORDS:
            self._forget()
        at = np.searchsorted(self.hashes, hashes)
        new = np.flatnonzero(np.r_[self.hashes, np.uint64(0)][at] != hashes) if len(self.hashes) else np.arange(len(hashes))
        if len(new):
            raw = data.tobytes()
            ids, count = self._encode([raw[a:b].decode() for a, b in zip(words.start[first[new]].tolist(), words.end[first[new]].tolist())])
            start = len(self.ids) + np.cumsum(count) - count
            self.ids = np.concatenate([self.ids, ids])
            self.start, self.count = np.insert(self.start, at[new], start), np.insert(self.count, at[new], count)
            self.hashes = np.insert(self.hashes, at[new], hashes[new])
        of = np.searchsorted(self.hashes, hashes)[same]
        take, _ = ranges(self.start[of], self.start[of] + self.count[of])
        sizes = np.bincount(of_documents(words.first), weights=self.count[of], minlength=len(offsets) - 1).astype(np.int64)
        return self.ids[take], np.r_[0, np.cumsum(sizes)]


@lru_cache(2)
def word_tokens(path: str) -> WordTokens:
    return WordTokens(path)
