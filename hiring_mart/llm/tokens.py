"""Token ids of whole texts, from a vocabulary file of the tokenizers library.

Byte-level and word-level BPE never merge across a single space that stands
between two visible characters, so a text's ids are its space-separated pieces'
ids joined together. Each Python worker therefore encodes a piece once and
remembers its ids as packed bytes. A text that spells a special token, such as
an end mark, is encoded as a whole, as the library takes such a string out first.
"""

from __future__ import annotations

import os
import re

import numpy as np

END_ID = 0
_BATCH_CHARACTERS = 1_000_000
_DIGIT = "0"
_SEPARATOR = " " + _DIGIT
#: Stands for the ids of a piece that can only be encoded with the text around it.
_SPACED = ""
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
_ENCODERS: dict[tuple, "PieceEncoder"] = {}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def id_width(path: str) -> int:
    """The bytes that every id of a vocabulary file fits in: 2 or 4."""
    from tokenizers import Tokenizer

    return 2 if max(Tokenizer.from_file(path).get_vocab().values(), default=0) < 1 << 16 else 4


class PieceEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, remembering pieces.

    ``memory`` bounds the pieces remembered; beyond it the memory starts
    afresh, which costs time and changes nothing else.
    """

    def __init__(self, path: str, memory: int = 600_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._special = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        (self._separator_id,) = self._tokenizer.encode(_SEPARATOR, add_special_tokens=False).ids
        self._memory = memory
        self._known: dict = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The packed ids of each text, without any end id."""
        out: list[bytes] = []
        first, size = 0, 0
        for i, text in enumerate(texts):  # few texts at a time: their pieces take far more memory than they do
            size += len(text)
            if size >= _BATCH_CHARACTERS:
                out += self._encode_batch(texts[first : i + 1])
                first, size = i + 1, 0
        return out + self._encode_batch(texts[first:])

    def _encode_batch(self, texts: list[str]) -> list[bytes]:
        if len(self._known) > self._memory:
            self._known.clear()
        known, rows, unseen = self._known.get, [], {}
        for text in texts:
            if any(token in text for token in self._special):
                rows.append((None, (), ()))
                continue
            parts = text.split(" ")
            parts[0] = (parts[0],)
            ids = list(map(known, parts))
            gaps = [i for i, x in enumerate(ids) if x is None]
            parts = [parts[i] for i in gaps]
            unseen.update(dict.fromkeys(parts))
            rows.append((ids, gaps, parts))
        self._learn(unseen)
        out = []
        for text, (ids, gaps, parts) in zip(texts, rows, strict=True):
            if ids is None:
                out.append(np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes())
                continue
            for i, part in zip(gaps, parts, strict=True):
                ids[i] = known(part)
            try:
                out.append(b"".join(ids))
            except TypeError:
                out.append(self._encode_spaced(text))
        return out

    def _learn(self, new: dict) -> None:
        first = [p for p in new if isinstance(p, tuple)]
        later = [p for p in new if not isinstance(p, tuple)]
        usable = [p for p in later if p and not p[0].isspace() and not p[-1].isspace()]
        self._known.update(dict.fromkeys(later, _SPACED))
        self._known.update(zip(usable, self._encode_pieces([" " + p for p in usable]), strict=True))
        open_ended = [p for p in first if p[0][-1:].isspace() or not p[0]]
        self._known.update(dict.fromkeys(open_ended, _SPACED))
        closed = [p for p in first if p[0] and not p[0][-1].isspace()]
        self._known.update(zip(closed, self._encode_pieces([p[0] for p in closed]), strict=True))

    def _encode_spaced(self, text: str) -> bytes:
        """A text with runs of white space, or white space at its ends."""
        if not text:
            return b""
        first, *rest = _BETWEEN_WORDS.split(text)
        return b"".join(self._encode_pieces([first, *(" " + p for p in rest)]))

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Many pieces at once: joined by a lone digit, encoded, and cut at its id.

        The digit is always a token of its own between pieces that neither
        hold it nor start with a number; the others are encoded one by one.
        """
        out: list[bytes] = [b""] * len(pieces)
        alone = [i for i, p in enumerate(pieces) if _DIGIT in p or "<|" in p or p[0].isnumeric()]
        if alone:
            for i, e in zip(alone, self._tokenizer.encode_batch_fast([pieces[i] for i in alone], add_special_tokens=False), strict=True):
                out[i] = np.array(e.ids, dtype="<u4").tobytes()
        skip = set(alone)
        together = [i for i in range(len(pieces)) if i not in skip] if skip else range(len(pieces))
        groups = [together[at : at + 200] for at in range(0, len(together), 200)]
        joined = [_SEPARATOR.join([pieces[i] for i in g]) for g in groups]
        for group, e in zip(groups, self._tokenizer.encode_batch_fast(joined, add_special_tokens=False), strict=True):
            ids = np.array(e.ids, dtype="<u4")
            packed = ids.tobytes()
            start = 0
            ends = np.flatnonzero(ids == self._separator_id).tolist()
            ends.append(len(ids))
            for i, end in zip(group, ends, strict=True):
                out[i] = packed[4 * start : 4 * end]
                start = end + 1
        return out


def encoder(path: str) -> PieceEncoder:
    """This Python worker's encoder for a vocabulary file."""
    if path not in _ENCODERS:
        _ENCODERS[path] = PieceEncoder(path)
    return _ENCODERS[path]


def encode_documents(texts: list[str], path: str) -> list[bytes]:
    """The packed ids of each text, ended by the end id."""
    end = np.array([END_ID], dtype="<u4").tobytes()
    return [ids + end for ids in encoder(path).encode(texts)]
