"""Tokenizer files and the text pieces that can be encoded on their own."""

from __future__ import annotations

import os
import re
from pathlib import Path

import numpy as np

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

from tokenizers import Tokenizer

#: Pieces that a worker's cache may hold before its newer half goes, and the longest kept.
CACHE_PIECES = 400_000
CACHED_CHARS = 64

_SPACE_RUN = re.compile(r" (?:\s|$)")
_PIECE_START = re.compile(r" (?=\S)")
_tokenizers: dict[str, Tokenizer] = {}


def read_definition(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer's JSON file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text()


def tokenizer_from(definition: str) -> Tokenizer:
    """The tokenizer of a JSON definition, built once per worker."""
    if definition not in _tokenizers:
        _tokenizers[definition] = Tokenizer.from_str(definition)
    return _tokenizers[definition]


def spaced_pieces(text: str) -> list[str]:
    """A text cut before each space that a non-space follows.

    Byte-level BPE tokens always end there, so pieces can be encoded one by one.
    """
    parts = _PIECE_START.split(text) if _SPACE_RUN.search(text) else text.split(" ")
    return [parts[0], *[" " + x for x in parts[1:]]]


def encode_pieces(tok: Tokenizer, pieces: list[str]) -> list[bytes]:
    """Token ids of each piece as little-endian 32-bit integers, without begin or end tokens.

    All pieces are encoded in one call with one of the vocabulary's special
    tokens between them, which costs half as much as a call's result for each
    piece.  Pieces that hold this token's own text are encoded one by one.
    """
    special = [(number, x.content) for number, x in tok.get_added_tokens_decoder().items() if x.special]
    if not special:
        return [np.array(e.ids, "<u4").tobytes() for e in tok.encode_batch_fast(pieces, add_special_tokens=False)]
    number, mark = special[0]
    plain = [x for x in pieces if mark not in x]
    ids = np.array(tok.encode_batch_fast([mark.join(plain)], add_special_tokens=False)[0].ids, "<u4")
    ends = 4 * np.flatnonzero(ids == number)
    joined = ids.tobytes()
    found = map(joined.__getitem__, map(slice, [0, *(ends + 4).tolist()], [*ends.tolist(), len(joined)]))
    return [
        np.array(tok.encode(x, add_special_tokens=False).ids, "<u4").tobytes() if mark in x else next(found)
        for x in pieces
    ]


def trim_cache(cache: dict, fresh: list[str]) -> None:
    """Forget the long pieces among ``fresh``, and the newer half once the cache is full.

    Frequent pieces turn up early, so the older half holds them.
    """
    for piece in fresh:
        if len(piece) > CACHED_CHARS:
            del cache[piece]
    if len(cache) > CACHE_PIECES:
        for piece in list(cache)[CACHE_PIECES // 2 :]:
            del cache[piece]
