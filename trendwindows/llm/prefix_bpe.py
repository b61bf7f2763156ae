"""Exact byte-pair encoding by dynamic programming over prefixes, and decoding.

Every prefix of a word has one encoding, so it is enough to store its last token.
An Aho-Corasick automaton (the suffix links of all tokens) lists the tokens that end
at each position.  The one that stands last in the prefix's encoding is the one that
goes with the last token of the prefix before it: two tokens go together if encoding
their joined text gives back the two.  Following the stored tokens backwards gives
the ids.  The time is linear in a word's length, whatever the merges.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from hashlib import sha256

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from trendwindows.llm.encoding import PieceEncoder, TextEncoder, cut_at_spaces, drops_spaces, ragged
from trendwindows.llm.textbytes import held_for_stage

END = "\n"  # stands for the end-of-word suffix; never in byte-level text
KEPT_PAIRS = 300_000


class WordEncoder:
    """Token ids of single words (in byte-level letters) under a merge list."""

    def __init__(self, vocab: dict[str, int], merges: Iterable[tuple[str, str]], suffix: str):
        def mark(token: str) -> str:
            return token.removesuffix(suffix) + END if suffix and token.endswith(suffix) else token

        self._end = END if suffix else ""
        self._merge_rank: dict[tuple[int, int], int] = {}
        self._parts: dict[int, tuple[int, int, int]] = {}  # rank, left, right
        for rank, (left, right) in enumerate(merges):
            pair = vocab[left], vocab[right]
            self._merge_rank.setdefault(pair, rank)
            self._parts.setdefault(vocab[left + right], (rank, *pair))
        self._tokens = ahocorasick.Automaton()
        self._length = {number: len(mark(token)) for token, number in vocab.items()}
        for token, number in vocab.items():
            self._tokens.add_word(mark(token), (number, self._length[number]))
        self._tokens.make_automaton()
        self._edges: tuple[dict, dict] = {}, {}
        self._fits: dict[int, bool] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """What stands at the token's left (0) or right (1) edge while it is built from
        single letters: each part with the rank of the merge that takes it up."""
        found = self._edges[side].get(token)
        if found is None:
            found, until = [], float("inf")
            while True:
                found.append((token, until))
                if token not in self._parts:
                    break
                until, *parts = self._parts[token]
                token = parts[side]
            found.reverse()
            self._edges[side][found[-1][0]] = found
        return found

    def fits(self, left: int, right: int) -> bool:
        """Whether the joined text of two tokens is encoded as these two.

        Merges happen in the order of their ranks, from left to right.  The border
        holds if no merge across it comes before its sides are taken up by others.
        """
        a, b = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        while True:
            (x, x_until), (y, y_until) = a[i], b[j]
            rank = self._merge_rank.get((x, y))
            if rank is not None and rank < x_until and rank <= y_until:
                return False
            if i == len(a) - 1 and j == len(b) - 1:
                return True
            if x_until <= y_until:
                i += 1
            else:
                j += 1

    def __call__(self, word: str) -> list[int]:
        text = word + self._end
        last = [-1] * (len(text) + 1)  # token that ends the encoding of each prefix
        known, tokens = self._fits, self._tokens
        if len(known) > KEPT_PAIRS:
            known.clear()
        for at, (token, length) in tokens.iter(text):
            stop = at + 1
            if last[stop] < 0:
                start = stop - length
                if start:
                    before = last[start]
                    if before < 0:
                        continue
                    pair = before << 32 | token
                    holds = known.get(pair)
                    if holds is None:
                        holds = known[pair] = self.fits(before, token)
                    if not holds:
                        continue
                last[stop] = token
        ids, stop = [], len(text)
        while stop:
            ids.append(last[stop])
            stop -= self._length[last[stop]]
        ids.reverse()
        return ids


class TextCodec:
    """Encodes and decodes whole texts as ``tokenizers`` does with the same file.

    For vocabularies that drop white space and have no decoder, where decoding joins
    the tokens with spaces.  Special tokens in a text are recognised.
    """

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        if not drops_spaces(tokenizer_json) or spec["decoder"]:
            raise ValueError("needs a vocabulary that drops white space and has no decoder")
        model = spec["model"]
        merges = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        words = WordEncoder(model["vocab"], map(tuple, merges), model["end_of_word_suffix"] or "")
        self.encode = TextEncoder(PieceEncoder(tokenizer_json, words), cut_at_spaces)

        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        names = model["vocab"] | special
        texts = [b""] * (max(names.values()) + 1)
        for name, number in names.items():
            texts[number] = name.encode() + b" "
        self._name_bytes = np.frombuffer(b"".join(texts), np.uint8)
        self._name_length = np.fromiter(map(len, texts), np.int64, len(texts))
        self._name_start = np.cumsum(self._name_length) - self._name_length

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of some ids, in UTF-8: their tokens, joined by spaces."""
        return ragged(self._name_bytes, self._name_start[ids], self._name_length[ids]).tobytes()[:-1]


@held_for_stage
def text_codec(tokenizer_json: str) -> TextCodec:
    """One codec for a worker process, shared by its tasks."""
    return TextCodec(tokenizer_json)


def text_digests(tokenizer_json: str):
    """Function of a text column: encodes each text, decodes its ids, and gives
    ``n_tokens``, ``ids_sha256`` (of little-endian 32-bit ids) and ``decoded_sha256``."""

    @F.arrow_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def digest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = text_codec(tokenizer_json)
        for texts in batches:
            rows = []
            for found in codec.encode(texts):
                ends = found.offsets.tolist()
                for a, b in zip(ends[:-1], ends[1:]):
                    ids = found.values[a:b]
                    rows.append((b - a, sha256(ids).hexdigest(), sha256(codec.decode(ids)).hexdigest()))
            columns = list(zip(*rows)) or [(), (), ()]
            kinds = pa.int64(), pa.string(), pa.string()
            yield pa.StructArray.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], names=["n_tokens", "ids_sha256", "decoded_sha256"]
            )

    return digest.asNondeterministic()
