"""Token ids of whole texts from a stored tokenizer, quickly.

Most of a text's words occur again and again, so texts are cut at white space
and each distinct piece is encoded once and remembered by the worker, in a few
arrays of numbers.  A cut is made only before a single white-space character or
run that the tokenizer starts a token with, so the joined ids equal those of
the whole text.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lattix.llm.words import span_hashes, text_bytes

#: Pieces that a worker remembers, some 40 bytes each; beyond them it forgets the half that it met least often.
REMEMBERED = 3_000_000

#: Words that can be encoded many at a time, with a sign between them that has a token of its own.
_SIGN = "|"
_WORD = re.compile(r" [^\W_][^|\s]*\Z")
_JOINED = 500
#: Has every kind of cut at the ends of words and lines.
_PROBE = "One, two; caf\xe9: (three)!\nFour? five.\nSix it's; 7, a.b\n"


def _class(*chars: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[np.frombuffer("".join(chars).encode("latin-1"), np.uint8)] = True
    return table


_WHITE = _class("\t\n\v\f\r ")
_LETTER = _class("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_STOP = _class(".,;:!?")
#: First bytes of the characters beyond ASCII that are white space.
_WIDE_LEAD = _class("\xe1\xe2\xe3")


def cut_places(raw: np.ndarray, offsets: np.ndarray, at_stops: bool) -> np.ndarray:
    """Where pieces of the texts begin.

    Each text begins a piece, and so does white space behind something else.
    With ``at_stops`` punctuation behind a letter and a letter behind a
    single line feed do too.
    """
    one, two, three = (np.concatenate([np.full(n, 32, np.uint8), raw[:-n]])[: len(raw)] for n in (1, 2, 3))
    maybe_white = _WHITE[one] | (two == 0xC2) | _WIDE_LEAD[three]
    begins = _WHITE[raw] & ~maybe_white
    if at_stops:
        accented = (two == 0xC3) & (one != 0x97) & (one != 0xB7)
        begins |= _STOP[raw] & (_LETTER[one] | accented)
        begins |= _LETTER[raw] & (one == 10) & (_LETTER | _STOP)[two]
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(begins)


def read_tokenizer(path: str) -> str:
    """The tokenizer file's text, which travels to the tasks with their code."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices ``values[start : start + length]`` one after another."""
    ends = np.cumsum(lengths)
    at = np.repeat(starts - ends + lengths, lengths)
    at += np.arange(len(at))
    return values[at]


class Memory:
    """The ids of pieces, found by a 64-bit hash of the piece."""

    def __init__(self):
        self.hashes = np.zeros(0, np.uint64)
        self.starts, self.lengths, self.met = (np.zeros(0, np.int64) for _ in range(3))
        self.ids = np.zeros(0, np.uint32)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each hash stands or would stand, and whether it does."""
        at = np.searchsorted(self.hashes, hashes)
        if not len(self.hashes):
            return at, np.zeros(len(at), bool)
        return at, self.hashes[np.minimum(at, len(self.hashes) - 1)] == hashes

    def add(self, hashes: np.ndarray, pieces: list[bytes]) -> None:
        """Pieces that are new, by ascending hash."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces)) // 4
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.starts = np.insert(self.starts, at, len(self.ids) + np.cumsum(lengths) - lengths)
        self.lengths = np.insert(self.lengths, at, lengths)
        self.met = np.insert(self.met, at, 0)
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(pieces), np.uint32)])

    def forget(self) -> None:
        """Keep the half that was met most often."""
        kept = np.sort(np.argsort(self.met, kind="stable")[len(self.met) // 2 :])
        self.ids = gather(self.ids, self.starts[kept], self.lengths[kept])
        self.hashes, self.lengths, self.met = self.hashes[kept], self.lengths[kept], self.met[kept] // 2
        self.starts = np.cumsum(self.lengths) - self.lengths


class Encoder:
    """Encodes texts; names of special tokens that stand in a text are ordinary text."""

    def __init__(self, tokenizer: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        (self._sign,) = self._tokenizer.encode(f" {_SIGN}", add_special_tokens=False).ids
        self._known, self._at_stops = Memory(), True
        whole = self._tokenizer.encode(_PROBE, add_special_tokens=False).ids
        self._at_stops = self.encode(pa.array([_PROBE]), 0)[0][:-1].tolist() == whole

    def _words(self, words: list[str]) -> list[bytes]:
        """The ids of words with a space before, from one call: a sign that no word holds stands between them."""
        made = self._tokenizer.encode_batch_fast([f" {_SIGN}".join(["", *words, ""])], add_special_tokens=False)
        ids = np.array(made[0].ids, np.uint32)
        cuts = np.flatnonzero(ids == self._sign).tolist()
        coded = ids.tobytes()
        return [coded[4 * a + 4 : 4 * b] for a, b in zip(cuts, cuts[1:])]

    def _encoded(self, pieces: list[str]) -> list[bytes]:
        """Each piece's ids."""
        out: list[bytes] = [b""] * len(pieces)
        easy = [n for n, p in enumerate(pieces) if _WORD.match(p)]
        for a in range(0, len(easy), _JOINED):
            some = easy[a : a + _JOINED]
            for n, ids in zip(some, self._words([pieces[n] for n in some])):
                out[n] = ids
        hard = sorted(set(range(len(pieces))).difference(easy))
        for n, made in zip(hard, self._tokenizer.encode_batch_fast([pieces[n] for n in hard], add_special_tokens=False)):
            out[n] = np.array(made.ids, np.uint32).tobytes()
        return out

    def _pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The pieces' ids one after another, and how many each has."""
        coded, known = pieces.dictionary_encode(), self._known
        raw, offsets = text_bytes(coded.dictionary)
        hashes = span_hashes(raw, offsets[:-1], offsets[1:], cased=True)
        if len(known.hashes) > REMEMBERED:
            known.forget()
        at, found = known.find(hashes)
        if not found.all():
            new, first = np.unique(hashes[~found], return_index=True)
            known.add(new, self._encoded(coded.dictionary.take(pa.array(np.flatnonzero(~found)[first])).to_pylist()))
            at, _ = known.find(hashes)
        known.met[at] += 1
        codes = at[coded.indices.to_numpy()]
        return gather(known.ids, known.starts[codes], known.lengths[codes]), known.lengths[codes]

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids, each text's closed by the ``end`` id, and where each text begins."""
        raw, offsets = text_bytes(texts)
        if not len(raw):
            return np.full(len(texts), end, np.uint32), np.arange(len(texts) + 1)
        begins = cut_places(raw, offsets, self._at_stops)
        bounds = np.append(begins, len(raw))
        pieces = pa.LargeStringArray.from_buffers(len(begins), pa.py_buffer(bounds), pa.py_buffer(raw))
        ids, lengths = self._pieces(pieces)
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.searchsorted(begins, offsets[1:])]
        return np.insert(ids, ends, np.uint32(end)), np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])


@lru_cache(maxsize=2)
def encoder(tokenizer: str) -> Encoder:
    """The worker's encoder, kept between tasks."""
    return Encoder(tokenizer)
