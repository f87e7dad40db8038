"""Token ids of texts by a byte-level BPE file of the `tokenizers` library, with the ids of frequent words remembered.

The byte-level split never joins a word to what stands before its leading space, nor letters to a single mark after
them. A text can therefore be encoded piece by piece, and a worker sends each distinct piece through the tokenizer
once. Texts in which the rule could fail are cut less finely, so the ids always equal those of one call over the text.
"""

from __future__ import annotations

import hashlib
import re
import struct

from tokenizers import Tokenizer

#: Neighbours among which a full stop, a comma or a line break may belong to a longer piece.
_UNSAFE = re.compile(r"\s[\s.,]|[.,][^\w\s]|[^\w\s][.,]|_[.,]|[.,]_|\0")
#: The same for Latin-1 texts, on one letter per character: space, stop or comma, other mark, null, or else a word's.
_UNSAFE_SHAPES = (b"ss", b"sp", b"pp", b"px", b"xp", b"0")
_SHAPES = bytes(
    ord("0" if not i else "s" if chr(i).isspace() else "p" if chr(i) in ".," else "a" if chr(i).isalnum() else "x")
    for i in range(256))
_BEFORE_SPACED_WORD = re.compile(r"(?= \S)")
_LONGEST_REMEMBERED = 64


def _unsafe(text: str) -> bool:
    try:
        shape = text.encode("latin-1").translate(_SHAPES)
    except UnicodeEncodeError:
        return bool(_UNSAFE.search(text))
    return any(s in shape for s in _UNSAFE_SHAPES)


def split_pieces(text: str) -> list[str]:
    """Cuts a text into parts that the byte-level split would never join."""
    if _unsafe(text):
        return _BEFORE_SPACED_WORD.split(text)
    marked = text.replace(" ", "\0 ").replace(",", "\0,\0").replace(".", "\0.\0").replace("\n", "\0\n\0")
    return marked.split("\0")


def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in a byte-level vocabulary: itself if printable, else from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


_LETTER_OF_BYTE = _byte_letters()


#: The encoder of this worker, by tokenizer: later tasks go on with the words that earlier ones have learned.
_SHARED: dict[bytes, WordEncoder] = {}


def shared_encoder(tokenizer: bytes) -> WordEncoder:
    """The worker's encoder for this content of a tokenizer file; only the last one is kept."""
    key = hashlib.sha256(tokenizer).digest()
    if key not in _SHARED:
        _SHARED.clear()
        _SHARED[key] = WordEncoder(tokenizer)
    return _SHARED[key]


class WordEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    `tokenizer` is the content of a tokenizer file; `max_words` bounds the remembered pieces.
    """

    def __init__(self, tokenizer: bytes, max_words: int = 600_000):
        self._tokenizer = Tokenizer.from_buffer(tokenizer)
        self._model = self._tokenizer.model
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._half = max_words // 2
        self._known: dict[str, bytes] = {"": b""}
        self._older: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        if any(s in text for s in self._special):
            return self._packed(self._tokenizer.encode(text, add_special_tokens=False).ids)
        pieces = split_pieces(text)
        found = list(map(self._known.get, pieces))
        if None in found:
            found = [self._learn(p) if ids is None else ids for p, ids in zip(pieces, found)]
        return b"".join(found)

    def _learn(self, piece: str) -> bytes:
        """Ids of a piece that isn't among the newer half of those remembered; it joins them."""
        ids = self._known.get(piece) or self._older.get(piece)
        if ids is None:
            if piece.isalpha() or piece[:1] == " " and piece[1:].isalpha():  # the split keeps it whole
                letters = piece if piece.isascii() else piece.encode().decode("latin-1")
                ids = self._packed([t.id for t in self._model.tokenize(letters.translate(_LETTER_OF_BYTE))])
            else:
                ids = self._packed(self._tokenizer.encode(piece, add_special_tokens=False).ids)
        if len(piece) <= _LONGEST_REMEMBERED:
            if len(self._known) >= self._half:
                self._older, self._known = self._known, {"": b""}
            self._known[piece] = ids
        return ids

    @staticmethod
    def _packed(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)
