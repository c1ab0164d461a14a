"""Words and word shingles of a whole Arrow text column as 64-bit hashes, without a Python loop per word.

A word is a run of bytes other than space and the control characters tab to carriage return; A-Z
count as a-z.  Equal words hash alike in every task and every run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are hashed in slices of about this many bytes, which bounds the temporary arrays.
SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
#: With marks as separators too, only ASCII letters, digits and bytes above 127 make words.
_IS_LETTER = np.array([chr(b).isalnum() or b > 127 for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(_LOWER.astype(np.uint64) + np.uint64(1))
_STEP = mix(np.arange(64, dtype=np.uint64) + np.uint64(1 << 20)) | np.uint64(1)
_powers: list[np.ndarray] = []


def _position_powers(n: int) -> list[np.ndarray]:
    """Powers of the odd base and of its inverse modulo 2**64, for at least n positions."""
    if not _powers or _powers[0].size < n:
        size = max(n, 2 * SLICE_BYTES)
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        _powers[:] = [np.concatenate(([np.uint64(1)], np.cumprod(np.full(size, b)))) for b in (_BASE, inverse)]
    return _powers


def lowered(data: np.ndarray) -> np.ndarray:
    """A copy of UTF-8 bytes with A-Z as a-z."""
    return _LOWER[data]


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offset of each text in them; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", dtype=np.uint8), offsets


def slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> list[tuple[int, int]]:
    """Split texts into runs of whole texts with about ``size`` bytes each; a longer text stays alone."""
    out, lo, n = [], 0, len(offsets) - 1
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + size, side="right")) - 1)
        out.append((lo, min(hi, n)))
        lo = out[-1][1]
    return out


def word_spans(data: np.ndarray, offsets: np.ndarray, marks: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; a word never runs over the end of its text."""
    word = (_IS_WORD if marks else _IS_LETTER)[data]
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    full = offsets[1:] > offsets[:-1]
    begins, ends = offsets[:-1][full], offsets[1:][full] - 1
    first[begins], last[ends] = word[begins], word[ends]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the word in each span of the bytes."""
    powers, inverse = _position_powers(data.size)
    sums = np.zeros(data.size + 1, np.uint64)
    np.cumsum(_BYTE[data] * powers[: data.size], out=sums[1:])
    return mix((sums[end] - sums[start]) * inverse[start])


def word_hashes(texts: pa.Array | pa.ChunkedArray, marks: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in order, and for each text the index of its first word (one more at the end).

    Without ``marks``, ASCII marks separate words instead of belonging to them.
    """
    data, offsets = text_bytes(texts)
    hashes, bounds, total = [], [np.zeros(1, np.int64)], 0
    for lo, hi in slices(offsets):
        own = offsets[lo : hi + 1] - offsets[lo]
        part = data[offsets[lo] : offsets[hi]]
        start, end = word_spans(part, own, marks)
        hashes.append(span_hashes(part, start, end))
        bounds.append(np.searchsorted(start, own[1:]) + total)
        total += start.size
    return (np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)), np.concatenate(bounds)


def shingle_hashes(
    words: np.ndarray, bounds: np.ndarray, width: int, short: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``width`` words inside one text, and the text's index.

    With ``short``, a text with fewer words (but not none) gives its whole sequence as one shingle.
    """
    n, count = words.size - width + 1, np.diff(bounds)
    hashes, owner = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    if n > 0:
        of = np.repeat(np.arange(count.size), count)
        whole = of[:n] == of[width - 1 :]
        total = np.full(n, np.uint64(width))
        for j in range(width):
            total += words[j : j + n] * _STEP[j]
        hashes, owner = mix(total[whole]), of[:n][whole]
    for k in range(1, width if short else 1):
        few = np.flatnonzero(count == k)
        total = np.full(few.size, np.uint64(k))
        for j in range(k):
            total += words[bounds[few] + j] * _STEP[j]
        hashes, owner = np.concatenate((hashes, mix(total))), np.concatenate((owner, few))
    return hashes, owner


def distinct_per_text(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct hashes, shortened to 50 bits and ascending, texts in order.

    Sorting one number that holds the text's index above the hash is several times faster than
    sorting by two keys.
    """
    texts, own, of = 1 << 14, [], []
    for lo in range(0, int(owner.max(initial=-1)) + 1, texts):
        here = (owner >= lo) & (owner < lo + texts)
        keys = np.sort(((owner[here] - lo).astype(np.uint64) << np.uint64(50)) | (hashes[here] >> np.uint64(14)))
        keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))[: keys.size]]
        own.append(keys & np.uint64((1 << 50) - 1))
        of.append((keys >> np.uint64(50)).astype(np.int64) + lo)
    return (np.concatenate(own), np.concatenate(of)) if own else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
