"""Word-level views of Arrow text columns, shared by the text operators.

A word is a run of characters other than the six ASCII white-space
characters.  Texts are handled in slices of bounded size, so a batch with
some very long documents needs no more memory than any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut a text column into runs of rows of about ``limit`` bytes; nulls become empty texts.

    A single text over the limit makes a run of its own and stays whole.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


@dataclass
class Words:
    """The words of a run of texts, in order: ``doc`` is each word's text, ``counts`` the words per text."""

    words: pa.Array
    doc: np.ndarray
    counts: np.ndarray

    @property
    def first(self) -> np.ndarray:
        """Index of each text's first word; for a text without words, where it would stand."""
        return np.concatenate([[0], np.cumsum(self.counts)[:-1]]).astype(np.int64)


def split_words(texts: pa.Array) -> Words:
    """Split texts (without nulls) into words."""
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    doc = pc.list_parent_indices(lists)
    filled = pc.greater(pc.binary_length(words), 0)
    words, doc = words.filter(filled), doc.filter(filled).to_numpy(zero_copy_only=False)
    return Words(words, doc, np.bincount(doc, minlength=len(texts)))


def joined_words(w: Words) -> tuple[memoryview, np.ndarray, np.ndarray]:
    """All words in one buffer, those of a text separated by one space, with each word's start and end.

    A run of words of one text is then a plain slice of the buffer.
    """
    offsets = np.concatenate([[0], np.cumsum(w.counts)])
    lists = pa.LargeListArray.from_arrays(pa.array(offsets, pa.int64()), w.words)
    buffer = memoryview(pc.binary_join(lists, pa.scalar(" ", w.words.type)).buffers()[2] or b"")
    sizes = pc.binary_length(w.words).to_numpy(zero_copy_only=False).astype(np.int64)
    texts_before = np.cumsum(w.counts > 0)[w.doc] - 1 if len(w.doc) else np.zeros(0, np.int64)
    starts = np.cumsum(sizes) - sizes + np.arange(len(sizes)) - texts_before
    return buffer, starts, starts + sizes

