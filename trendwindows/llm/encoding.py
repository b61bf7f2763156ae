"""Token ids of many texts, with each distinct piece of text encoded once.

The pre-tokenisers of the supported vocabularies never join text across a space
that follows other text.  So texts are cut there, as arrays of bytes; the distinct
pieces of a slice are looked up in a table of bounded size, and only those that are
not in it are encoded.  The ids of whole texts are then put together by array
indexing.  The result equals encoding each text as a whole.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from trendwindows.llm.textbytes import SpanHasher, Texts, held_for_stage, text_slices

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core

SLICE_BYTES = 1 << 20
KEPT_PIECES = 300_000  # in a table of an encoder
KEPT_WORDS = 50_000  # of pieces that are not in it

# Bytes that certainly belong to a character other than white space: printable
# ASCII, and the lead byte of accented Latin letters.
SOLID = np.zeros(256, bool)
SOLID[0x21:0x7F] = True
SOLID[0xC3] = True


class Ids(NamedTuple):
    """Ids of a slice of texts, one after another, with their boundaries."""

    values: np.ndarray  # uint32
    offsets: np.ndarray  # int64, one more than there are texts


def ragged(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``values[start : start + length]``, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    at = np.arange(total, dtype=np.int64)
    at += np.repeat(starts - ends + lengths, lengths)
    return values[at]


def _solid_before(data: np.ndarray) -> np.ndarray:
    """For each position, whether the character before it is certainly no white space."""
    solid = np.zeros(len(data) + 1, bool)
    solid[1:] = SOLID[data] & (data != 0xC3)
    solid[2:] |= data[:-1] == 0xC3
    return solid


def cut_before_spaces(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Pieces for byte-level vocabularies, where a word takes the space before it."""
    data, offsets = texts.data, texts.offsets
    solid = _solid_before(data)
    newline = data == 10
    cut = np.zeros(len(data) + 1, bool)
    cut[:-1] = ((data == 32) | newline) & solid[:-1]
    # a single line feed between solid characters is a piece of its own
    cut[1:-1] |= cut[:-2] & newline[:-1] & SOLID[data[1:]]
    cut[offsets] = True
    edges = np.flatnonzero(cut)
    return edges[:-1], edges[1:]


def cut_at_spaces(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Pieces for vocabularies that drop white space: runs without space and line feed."""
    inside = (texts.data != 32) & (texts.data != 10)
    edge = np.zeros(len(inside) + 1, bool)
    edge[texts.offsets] = True
    before, after = np.r_[False, inside], np.r_[inside, False]
    return np.flatnonzero(after & (~before | edge)), np.flatnonzero(before & (~after | edge))


class PieceTable:
    """Ids of pieces by their hashes, in sorted arrays: about 40 bytes a piece.

    When ``kept`` pieces have been used since the last round, the others are dropped: memory
    stays bounded and frequent pieces stay.
    """

    def __init__(self, kept: int):
        self._kept = kept
        self._keys = np.zeros(0, np.uint64)
        self._start, self._length = np.zeros(0, np.int64), np.zeros(0, np.int32)
        self._used = np.zeros(0, bool)
        self._ids = np.zeros(0, np.uint32)

    def __len__(self) -> int:
        return len(self._keys)

    def find(self, keys: np.ndarray, encode: Callable[[np.ndarray], Ids]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, and where those of each of the different ``keys`` start and how many they are.

        ``encode`` gives the ids for positions in ``keys`` that the table lacks.
        """
        if np.count_nonzero(self._used) > self._kept:
            self._drop_unused()
        order = np.argsort(keys)
        keys = keys[order]
        at = np.searchsorted(self._keys, keys)
        known = np.zeros(len(keys), bool)
        inside = at < len(self._keys)
        known[inside] = self._keys[at[inside]] == keys[inside]
        self._used[at[known]] = True
        if not known.all():
            new = ~known
            self._add(at[new], keys[new], encode(order[new]))
            at += np.cumsum(new) - new  # new pieces before it
        start, length = np.empty(len(keys), np.int64), np.empty(len(keys), np.int64)
        start[order], length[order] = self._start[at], self._length[at]
        return self._ids, start, length

    def _add(self, at: np.ndarray, keys: np.ndarray, found: Ids) -> None:
        start, length = len(self._ids) + found.offsets[:-1], np.diff(found.offsets).astype(np.int32)
        self._ids = np.concatenate([self._ids, found.values])
        self._keys = np.insert(self._keys, at, keys)
        self._start, self._length = np.insert(self._start, at, start), np.insert(self._length, at, length)
        self._used = np.insert(self._used, at, True)

    def _drop_unused(self) -> None:
        stay = self._used
        self._keys, length = self._keys[stay], self._length[stay]
        self._ids = ragged(self._ids, self._start[stay], length)
        self._start, self._length = np.cumsum(length, dtype=np.int64) - length, length
        self._used = np.zeros(len(length), bool)


class TextEncoder:
    """Ids of whole texts, from a function that encodes a piece."""

    def __init__(self, encode: Callable[[str], list[int]], cut: Callable, kept: int = KEPT_PIECES, slice_bytes: int = SLICE_BYTES):
        self._encode, self._cut, self._slice_bytes = encode, cut, slice_bytes
        self.pieces = PieceTable(kept)

    def __call__(self, texts: pa.Array) -> Iterator[Ids]:
        """The ids of a string column, slice by slice; null is an empty text."""
        for part in text_slices(texts, self._slice_bytes):
            yield self._slice(part)

    def _slice(self, part: Texts) -> Ids:
        start, end = self._cut(part)
        pieces = pa.array(SpanHasher(part.data)(start, end)).dictionary_encode()
        which = pieces.indices.to_numpy()
        # pieces are numbered as they come
        first = np.flatnonzero(np.diff(np.maximum.accumulate(which), prepend=-1)) if len(which) else which
        raw = part.data.tobytes()

        def encode(new: np.ndarray) -> Ids:
            at = first[new]
            ids, ends = array("I"), array("q", [0])
            for a, b in zip(start[at].tolist(), end[at].tolist()):
                ids.extend(self._encode(raw[a:b].decode()))
                ends.append(len(ids))
            return Ids(np.frombuffer(ids, np.uint32), np.frombuffer(ends, np.int64))

        ids, at, lengths = self.pieces.find(pieces.dictionary.to_numpy(), encode)
        each = lengths[which]
        ends = np.r_[0, np.cumsum(each)]
        return Ids(ragged(ids, at[which], each), ends[np.searchsorted(start, part.offsets)])


def drops_spaces(tokenizer_json: str) -> bool:
    """Whether the vocabulary's pre-tokeniser removes white space."""
    steps = json.loads(tokenizer_json)["pre_tokenizer"]
    return any(s.get("behavior") == "Removed" for s in steps.get("pretokenizers", [steps]))


# A word of Latin-1 letters, perhaps after a space, with ASCII marks behind it (no
# apostrophe, which can begin a contraction).  Pre-tokenisers cut it before the marks
# and normalisers at most lower-case it.
SIMPLE_PIECE = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


@held_for_stage
def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """The library's tokenizer, held once in a process (about 25 MB)."""
    return Tokenizer.from_str(tokenizer_json)


def byte_letters() -> dict[int, int]:
    """The letters that byte-level vocabularies write for bytes that do not print:
    U+0100 and following, in order."""
    hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
    return {byte: 256 + i for i, byte in enumerate(hidden)}


class PieceEncoder:
    """Ids of a piece of text: cut as the tokenizer's file says, each word encoded by
    ``encode_word``, which takes it in byte-level letters.  Special tokens are found."""

    def __init__(self, tokenizer_json: str, encode_word: Callable[[str], list[int]], kept: int = KEPT_WORDS):
        tokenizer = load_tokenizer(tokenizer_json)
        spec = json.loads(tokenizer_json)
        self._lowers = bool(spec["normalizer"])
        self._normalize = tokenizer.normalizer.normalize_str if spec["normalizer"] else str
        self._cut = tokenizer.pre_tokenizer.pre_tokenize_str
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        longest_first = sorted(self._special, key=len, reverse=True)
        self._find_special = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")")
        self._letters = byte_letters()
        self._space = chr(self._letters[ord(" ")])
        self._word = lru_cache(maxsize=kept)(encode_word)

    def __call__(self, piece: str) -> list[int]:
        if simple := SIMPLE_PIECE.fullmatch(piece):
            letters, marks = simple.groups()
            if self._lowers:
                letters = letters.lower()
            if letters.isascii():
                letters = letters.replace(" ", self._space)
            else:
                letters = letters.encode().decode("latin-1").translate(self._letters)
            return self._word(letters) + self._word(marks) if marks else self._word(letters)
        ids: list[int] = []
        for part in self._find_special.split(piece):
            if part in self._special:
                ids.append(self._special[part])
            elif part:
                for word, _ in self._cut(self._normalize(part)):
                    ids += self._word(word)
        return ids


def library_words(tokenizer_json: str) -> Callable[[str], list[int]]:
    """Word encoder of the ``tokenizers`` library."""
    tokenize = load_tokenizer(tokenizer_json).model.tokenize
    return lambda word: [token.id for token in tokenize(word)]


@held_for_stage
def text_encoder(tokenizer_json: str, slice_bytes: int = SLICE_BYTES) -> TextEncoder:
    """One encoder for a worker process, shared by its tasks: the ids that the
    ``tokenizers`` library gives without added special tokens.

    Larger slices of text need less time, as fewer pieces are looked up again, and about 50 times
    their size.
    """
    cut = cut_at_spaces if drops_spaces(tokenizer_json) else cut_before_spaces
    return TextEncoder(PieceEncoder(tokenizer_json, library_words(tokenizer_json)), cut, slice_bytes=slice_bytes)


def read_tokenizer(path: str) -> str:
    """A tokenizer file's text; it is read once and sent to the tasks (2 MB)."""
    with open(path, encoding="utf-8") as file:
        return file.read()
