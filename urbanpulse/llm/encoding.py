"""Token ids of many texts, encoding each distinct piece of text once.

A byte-pair tokenizer never joins what its split pattern separates. The patterns of the
supported vocabularies (letters, digits, other signs, white space) always separate at the
start of white space that follows a visible character, and at an ASCII sign that follows a
letter. Texts are cut there; a piece that was met before takes its ids from a table. The
result equals encoding whole texts.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from urbanpulse.llm.words import SPACE, span_hashes

#: Bytes of ids and hashes of pieces that a worker remembers before it starts anew.
REMEMBERED_BYTES = 48 << 20
LINE_PIECES = 100

_LETTER = np.zeros(256, bool)
_LETTER[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True
_SIGN = np.zeros(256, bool)
_SIGN[:128] = ~_LETTER[:128] & ~SPACE[:128]
#: Second bytes, after 0xC3, of Latin letters; the two others are the signs for times and divide.
_LATIN = np.zeros(256, bool)
_LATIN[[b for b in range(0x80, 0xC0) if b not in (0x97, 0xB7)]] = True


def piece_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where the pieces of the texts begin: at each non-empty text and at every safe cut.

    After a character outside ASCII a cut is made only if it is a Latin letter, since others
    may be white space or signs that belong with what follows.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    space, letter, sign = SPACE[data], _LETTER[data], _SIGN[data]
    latin = np.zeros(len(data), bool)
    latin[1:] = (data[:-1] == 0xC3) & _LATIN[data[1:]]
    word = letter | latin
    cut = np.zeros(len(data), bool)
    cut[1:] = space[1:] & (word[:-1] | sign[:-1]) | sign[1:] & word[:-1]
    cut[bounds[:-1][np.diff(bounds) > 0]] = True
    return np.flatnonzero(cut)


class PieceEncoder:
    """Encodes text slices with one tokenizer and remembers the ids of their pieces.

    Control strings of the vocabulary, such as ``<|endoftext|>``, get their own ids inside texts,
    as the tokenizer gives them by itself; with ``plain_control`` they are text like any other.
    """

    def __init__(self, path: str, plain_control: bool = False, limit: int = REMEMBERED_BYTES):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain_control
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.control = [] if plain_control else [x.content for x in added]
        # Pieces are encoded many at a time, apart by a mark that has one id of its own.
        self.mark = next(x for x in ("\n", "\n\0\n") if len(self._encode([x])[0]) == 1)
        self.mark_id = self._encode([self.mark])[0][0]
        self.limit = limit
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)  # ascending; first and sizes belong to them
        self.first, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.int32)

    def remembered_bytes(self) -> int:
        return sum(x.nbytes for x in (self.keys, self.first, self.sizes, self.ids))

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_together(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids, sizes) of pieces for which ``_joinable`` holds."""
        lines = [self.mark.join(pieces[i:i + LINE_PIECES]) + self.mark
                 for i in range(0, len(pieces), LINE_PIECES)]
        ids = np.array(list(itertools.chain.from_iterable(self._encode(lines))), np.int32)
        marks = np.flatnonzero(ids == self.mark_id)
        return np.delete(ids, marks), np.diff(marks, prepend=-1) - 1

    def _encode_apart(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = self._encode(pieces)
        return (np.array(list(itertools.chain.from_iterable(found)), np.int32),
                np.array([len(x) for x in found], np.int64))

    def _joinable(self, piece: str) -> bool:
        """Whether marks around the piece leave its ids as they are and can be told from it."""
        bare = piece.removeprefix(" ")
        return (bool(bare) and not bare[0].isspace() and not bare[-1].isspace()
                and "\n" not in bare and "\0" not in bare
                and not any(x in bare for x in self.control))

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        together = np.array([self._joinable(x) for x in pieces], bool)
        for chosen, encode in ((together, self._encode_together), (~together, self._encode_apart)):
            places = np.flatnonzero(chosen)
            if not len(places):
                continue
            ids, sizes = encode([pieces[i] for i in places.tolist()])
            first = len(self.ids) + np.cumsum(sizes) - sizes
            order = np.argsort(keys[places])
            new = keys[places][order]
            at = np.searchsorted(self.keys, new)
            self.keys = np.insert(self.keys, at, new)
            self.first = np.insert(self.first, at, first[order])
            self.sizes = np.insert(self.sizes, at, sizes[order])
            self.ids = np.concatenate([self.ids, ids])

    def _known(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(places, found) of the keys among those remembered."""
        if not len(self.keys):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
        places = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return places, self.keys[places] == keys

    def _starts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Where pieces begin; a text that holds a control string is one piece."""
        starts = piece_starts(data, bounds)
        raw = data.tobytes() if self.control else b""
        for word in self.control:
            at = raw.find(word.encode())
            while at >= 0:
                text = int(np.searchsorted(bounds, at, "right"))
                begin, end = bounds[text - 1], bounds[text]
                starts = starts[(starts <= begin) | (starts >= end)]
                at = raw.find(word.encode(), int(end))
        return starts

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, first): text ``i`` has the ids ``first[i]`` to ``first[i + 1]``."""
        starts = self._starts(data, bounds)
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(len(bounds), np.int64)
        if self.remembered_bytes() > self.limit:
            self._forget()
        ends = np.append(starts[1:], len(data))
        coded = pc.dictionary_encode(pa.array(span_hashes(data, starts, ends)))
        codes, keys = coded.indices.to_numpy(), coded.dictionary.to_numpy()
        _, found = self._known(keys)
        if not found.all():
            sample = np.empty(len(keys), np.int64)
            sample[codes[::-1]] = np.arange(len(codes))[::-1]  # where each first occurs
            spots, raw = sample[~found], data.tobytes()
            self._learn(keys[~found], [raw[a:b].decode() for a, b in zip(
                starts[spots].tolist(), ends[spots].tolist())])
        place = self._known(keys)[0][codes]
        begin, sizes = self.first[place], self.sizes[place]
        after = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        ids = self.ids[np.arange(after[-1]) + np.repeat(begin - after[:-1], sizes)]
        return ids, after[np.searchsorted(starts, bounds)]


_KEPT: dict = {}


def kept_model(load, *args):
    """What ``load(*args)`` gives, kept by the worker between tasks until it needs another model;
    so a worker holds one vocabulary at a time."""
    if (load, args) not in _KEPT:
        _KEPT.clear()
        _KEPT[load, args] = load(*args)
    return _KEPT[load, args]


def piece_encoder(path: str, plain_control: bool = False) -> PieceEncoder:
    """The worker's encoder for a vocabulary file."""
    return kept_model(PieceEncoder, path, plain_control)
