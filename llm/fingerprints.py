"""Document fingerprints that tell equal texts apart from edited ones and show where they differ.

A fingerprint is a Merkle tree in one string. Its leaves are pieces of about eight words, cut where
the text itself says so, so that an edit moves no other cut. Paragraphs (lines) are digests of
their pieces, sections are digests of a few paragraphs, and the root is the digest of the
sections: equal texts have equal roots. Two trees are compared from the top, and only below
branches that differ.

    root/section:paragraph.piece.piece:paragraph.piece/section...
"""

from __future__ import annotations

from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F

from llm.words import slices, text_bytes

PIECE_WORDS, SECTION_PARAGRAPHS = 8, 4
DIGITS = 8
LEVELS = "/:."
_SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def piece_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places where pieces end: after every line, text and about every eighth word.

    Whether a word ends a piece depends on it and the white space after it alone: on the last
    three bytes before the space, all of which must belong to the text.
    """
    at = np.flatnonzero(_SPACES[data])
    inside = at[at - offsets[np.searchsorted(offsets, at, "right") - 1] >= 3]
    code = sum(data[inside - i].astype(np.uint32) * np.uint32(factor) for i, factor in ((1, 40503), (2, 30011), (3, 20021)))
    words = inside[(code >> np.uint32(7)) % PIECE_WORDS == 0]
    return np.unique(np.concatenate([words + 1, np.flatnonzero(data == 10) + 1, offsets[1:]]))


def _tree(text: memoryview, ends: list[int]) -> str:
    """The fingerprint of one text whose pieces end at `ends`."""
    root, out = sha256(), []
    section, paragraph, pieces, paragraphs = sha256(), sha256(), [], []
    at = 0
    for end in ends:
        leaf = sha256(text[at:end])
        paragraph.update(leaf.digest())
        pieces.append(leaf.hexdigest()[:DIGITS])
        at = end
        if text[end - 1] == 10 or end == len(text):
            digest = paragraph.digest()
            section.update(digest)
            paragraphs.append(".".join([digest.hex()[:DIGITS], *pieces]))
            paragraph, pieces = sha256(), []
            if digest[-1] % SECTION_PARAGRAPHS == 0 or end == len(text):
                root.update(section.digest())
                out.append(":".join([section.hexdigest()[:DIGITS], *paragraphs]))
                section, paragraphs = sha256(), []
    return "/".join([root.hexdigest(), *out])


def fingerprints(texts: pa.Array) -> pa.Array:
    out = []
    for start, stop in slices(texts):
        data, offsets = text_bytes(texts[start:stop])
        ends, whole = piece_ends(data, offsets), memoryview(data.tobytes())
        places = np.searchsorted(ends, offsets, "right")
        out += [_tree(whole[a:b], (ends[i:j] - a).tolist()) if b > a else _tree(whole[:0], [])
                for a, b, i, j in zip(offsets[:-1].tolist(), offsets[1:].tolist(), places[:-1].tolist(), places[1:].tolist(), strict=True)]
    return pa.array(out, pa.string())


def share_in_common(a: str, b: str) -> float:
    """The share of both trees' pieces that have a partner in the other: 1 for equal texts, 0 for unrelated ones."""
    root = sha256().digest_size * 2
    if a[:root] == b[:root]:
        return 1.0
    pieces = a.count(".") + b.count(".")
    left, right = [a[root + 1:]] if len(a) > root else [], [b[root + 1:]] if len(b) > root else []
    common = 0
    for i, mark in enumerate(LEVELS):
        split = lambda branches: Counter(x for branch in branches for x in branch.split(mark)[min(i, 1):])
        left, right = split(left), split(right)
        equal = left & right
        common += sum(n * (branch.count(".") if mark != "." else 1) for branch, n in equal.items())
        left, right = (left - equal).elements(), (right - equal).elements()
    return 2 * common / pieces


def paragraphs_changed(a: str, b: str) -> list[int]:
    """Numbers, from 0, of the second text's paragraphs that the first does not hold."""
    listed = lambda tree: [p.partition(".")[0] for section in tree.split("/")[1:] for p in section.split(":")[1:]]
    known = set(listed(a))
    return [i for i, p in enumerate(listed(b)) if p not in known]


def fingerprint(text: Column | str) -> Column:
    """The fingerprint of a text column; null reads as an empty text."""
    return F.arrow_udf(fingerprints, "string")(text)


def _pairs(function, kind: pa.DataType):
    def run(a: pa.Array, b: pa.Array) -> pa.Array:
        missing = lambda x, y: x is None or y is None
        return pa.array([None if missing(x, y) else function(x, y) for x, y in zip(a.to_pylist(), b.to_pylist(), strict=True)], kind)
    return run


def likeness(a: Column | str, b: Column | str) -> Column:
    """How much two fingerprints have in common, from 0 to 1; null if one is missing."""
    return F.arrow_udf(_pairs(share_in_common, pa.float64()), "double")(a, b)


def changed_paragraphs(a: Column | str, b: Column | str) -> Column:
    """Which paragraphs of the second fingerprint's text are new to the first's; null if one is missing."""
    return F.arrow_udf(_pairs(paragraphs_changed, pa.list_(pa.int32())), "array<int>")(a, b)
