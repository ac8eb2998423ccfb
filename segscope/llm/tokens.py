"""Byte-level BPE token ids of whole texts, with the words seen before kept in memory."""

from __future__ import annotations

import json
import re

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: Words whose ids a worker remembers, and the length up to which it does.
KNOWN_WORDS = 1_000_000
KNOWN_CHARS = 48
#: A space next to white space or an end of the text.
UNEVEN = re.compile(r"(?:\A|\s) | (?:\s|\Z)")
#: White space too long for the faster encoder, which recurses over it.
LONG_SPACE = re.compile(r"\s{1000}")
EVEN_SPACE = re.compile(r"(?<=\S)(?= \S)")
#: How byte-level BPE cuts a text before merging.
CUTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _encoder(path: str) -> tiktoken.Encoding:
    """The tokenizer of a byte-level BPE ``tokenizer.json`` file, in the faster of two equal encoders."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    vocabulary = spec["model"]["vocab"]
    merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in spec["model"]["merges"]]
    if spec["pre_tokenizer"]["type"] != "ByteLevel" or merged != sorted(merged):
        raise ValueError(f"{path}: not a byte-level BPE vocabulary with ids in the order of its merges")
    shown = [b for b in range(256) if chr(b).isprintable() and not chr(b).isspace()]
    letters = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in shown)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): k for token, k in vocabulary.items() if token not in special}
    return tiktoken.Encoding("file", pat_str=CUTS, mergeable_ranks=ranks, special_tokens=special)


class WordTokenizer:
    """Same ids as the tokenizer file gives for a whole text, as little-endian unsigned 32-bit numbers.

    A byte-level BPE vocabulary never joins a word with the single space
    behind it, so a text can be cut before such spaces and each part encoded
    once, however often it occurs.
    """

    def __init__(self, path: str):
        self.path, self.encoder, self.patient = path, _encoder(path), None
        self.known: dict[str, bytes] = {}

    def _learn(self, part: str) -> bytes:
        if LONG_SPACE.search(part):
            self.patient = self.patient or Tokenizer.from_file(self.path)
            return np.array(self.patient.encode(part, add_special_tokens=False).ids, "<u4").tobytes()
        ids = np.array(self.encoder.encode(part, allowed_special="all"), "<u4").tobytes()
        if len(part) <= KNOWN_CHARS and len(self.known) < KNOWN_WORDS:
            self.known[part] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if "\0" in text or UNEVEN.search(text):
            parts = EVEN_SPACE.split(text)
        else:
            parts = text.replace(" ", "\0 ").split("\0")
        known = self.known
        return b"".join([known[p] if p in known else self._learn(p) for p in parts])


_loaded: dict[str, WordTokenizer] = {}


def load(path: str) -> WordTokenizer:
    """The tokenizer of a file, read once in each worker."""
    if path not in _loaded:
        _loaded[path] = WordTokenizer(path)
    return _loaded[path]
