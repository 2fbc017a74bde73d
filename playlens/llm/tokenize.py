"""Token ids of whole texts with a tokenizer file, fast for repeated words.

Byte-level tokenizers cut a text into words, numbers, marks and blanks before
they look for tokens, so each such part can be encoded apart.  Each worker keeps
the ids of parts it has seen; most of a text is then a dictionary lookup for each
part.  New parts of many texts are encoded in one call, one on each line, and the
ids are dealt back by the bytes that they stand for.  Ids are little-endian
unsigned 32-bit integers, joined as bytes.
"""

from __future__ import annotations

import functools
import json
import os
import re
from array import array
from collections.abc import Sequence

import numpy as np
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

#: Words a worker remembers before it starts afresh.
CACHED_WORDS = 1_000_000
#: Characters whose kind all versions of Unicode agree on.  Texts with others are cut only before spaces.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
_OTHERS = re.compile(f"[^\\t\\n\\r -~¡¿«»{_LETTERS}]")
#: How byte-level tokenizers cut a text.
_PARTS = re.compile(
    rf"'(?:s|t|re|ve|m|ll|d)| ?[{_LETTERS}]+| ?[0-9]+| ?[^\s0-9{_LETTERS}]+|\s+(?!\S)|\s+"
)
_BREAK = re.compile(r"(?<=\S)(?= \S)")
#: Parts that keep their tokens with a line feed on either side.
_LINE = re.compile(r" ?\S(?:.*\S)?", re.DOTALL)


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The path of a tokenizer file, by default in the folder ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_definition(spark: SparkSession, path: str):
    """Broadcasts a tokenizer file's text, so executors need no copy of the file."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


class Encoder:
    """Encodes texts without adding special tokens."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        before = parts.get("pre_tokenizer") or {}
        self._by_word = (
            before.get("type") == "ByteLevel"
            and before.get("use_regex", True)
            and not before.get("add_prefix_space")
            and not parts.get("normalizer")
            and not any(" " in t["content"] or t["lstrip"] or t["rstrip"] for t in parts["added_tokens"])
        )
        self._special = [t["content"] for t in parts["added_tokens"]]
        self._known: dict[str, bytes] = {}
        if self._by_word:
            # One character of a token's name stands for one byte.
            vocabulary = self._tokenizer.get_vocab()
            self._token_bytes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
            self._token_bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]

    def _ids(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return array("I", ids).tobytes()

    def _cut(self, text: str) -> list[str]:
        if any(token in text for token in self._special) or _OTHERS.search(text):
            return _BREAK.split(text)
        return _PARTS.findall(text)

    def _learn(self, new: set[str]) -> None:
        """Encodes new parts as the lines of one text."""
        lines = [p for p in new if _LINE.fullmatch(p) and not any(token in p for token in self._special)]
        for part in new.difference(lines):
            self._known[part] = self._ids(part)
        if not lines:
            return
        text = "\n" + "\n".join(lines)
        (found,) = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        ids = np.array(found.ids, dtype="<u4")
        ends = np.cumsum([len(line.encode()) + 1 for line in lines])
        stops = np.searchsorted(np.cumsum(self._token_bytes[ids]), ends) + 1
        joined, start = ids.tobytes(), 0
        for line, stop in zip(lines, (stops * 4).tolist()):
            self._known[line] = joined[start + 4 : stop]  # the first id is the line feed's
            start = stop

    def encode_all(self, texts: Sequence[str]) -> list[bytes]:
        """The ids of each text."""
        if not self._by_word:
            return [self._ids(text) for text in texts]
        if len(self._known) > CACHED_WORDS:
            self._known.clear()
        cut = [self._cut(text) for text in texts]
        new = set().union(*cut).difference(self._known)
        if new:
            self._learn(new)
        known = self._known
        return [b"".join([known[part] for part in parts]) for parts in cut]

    def encode(self, text: str) -> bytes:
        return self.encode_all([text])[0]


@functools.lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """One encoder for each worker process and tokenizer."""
    return Encoder(definition)
