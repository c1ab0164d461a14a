"""Token ids of whole texts from a tokenizer file, looked up by word.

Most words of a corpus repeat, so each word goes through the tokenizer once per worker process and
its ids are kept.  The ids equal those of encoding the text as a whole, because texts are cut only
where the tokenizer's own pattern always cuts.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Kept parts of words at most, per worker process; those that repeat stay longest.
MAX_PARTS = 600_000
#: Texts are cut into words in slices of about this many characters.
SLICE_CHARS = 1 << 22
#: Longer words are not kept.
MAX_WORD_CHARS = 200

#: Stands between words while a text is cut.
_SEPARATOR = "\x01"
#: White space where a tokenizer's cut depends on more than the next word.
_SPACE = r"[\t-\r\x1c-\x1f\x{85}\pZ]"
_IRREGULAR = [f"^{_SPACE}", _SPACE + _SPACE, _SPACE + "$"]
#: Latin letters, then marks that never join letters or digits in one token.
_PLAIN = r"^(?P<letters> ?[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[.,;:!?%&*#$|)]*)$"
_LETTERS = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")


def _runs(values: np.ndarray, size: np.ndarray, of: np.ndarray) -> np.ndarray:
    """Joins runs of ``values``, which lie one after the other with the given sizes, in the order ``of``."""
    length = size[of]
    shift = (np.cumsum(size) - size)[of] - (np.cumsum(length) - length)
    return values[np.arange(length.sum()) + np.repeat(shift, length)]


class Memory:
    """Remembered values in two generations: whatever is asked for again moves to the new one, the rest is forgotten."""

    def __init__(self, most: int):
        self.most, self.new, self.old = most, {}, {}

    def look_up(self, keys: list[str], make: Callable[[list[str]], Iterable[bytes]]) -> list[bytes]:
        """The value of each of the distinct keys; ``make`` gives the values that are not remembered."""
        if len(self.new) > self.most // 2:
            self.new, self.old = {}, self.new
        found = list(map(self.new.get, keys))
        moved = [i for i, value in enumerate(found) if value is None]
        for i in moved:
            found[i] = self.old.get(keys[i])
        unknown = [i for i in moved if found[i] is None]
        for i, value in zip(unknown, make([keys[i] for i in unknown])):
            found[i] = value
        # Long runs without a space hardly repeat.
        self.new.update((keys[i], found[i]) for i in moved if len(keys[i]) <= MAX_WORD_CHARS)
        return found


class TextEncoder:
    """Encodes texts to little-endian 32-bit ids.

    ``spaces`` tells whether the tokenizer keeps spaces, as the start of the next word (byte-level
    vocabularies), or drops white space and lower-cases words.  Special tokens in a text get their own
    ids, as the tokenizer does by default.
    """

    def __init__(self, path: str, spaces: bool):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        #: Texts that match must be encoded as a whole.
        self.uncut = "|".join([_SEPARATOR, *special, *(_IRREGULAR if spaces else [])])
        self.tokenizer.model._resize_cache(0)  # this class remembers words itself
        self.spaces = spaces
        self.parts = Memory(MAX_PARTS)
        self.letters = self._letters()

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _letters(self) -> dict[int, str] | None:
        """How the model reads each Latin letter and the space, or None if runs of letters are not always one word to it."""
        run = [chr(c) for c in range(0x100) if _LETTERS.fullmatch(chr(c)) and c > 32]
        run = run if self.spaces else sorted({c.lower() for c in run})
        read = {c: "".join(piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(c)) for c in [" ", *run]}
        text = " " * self.spaces + "".join(run + run[::-1])
        normal = self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text
        pieces = [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]
        return {ord(c): v for c, v in read.items()} if pieces == ["".join(read[c] for c in text)] else None

    def _ids_of_parts(self, parts: list[str]) -> Iterator[bytes]:
        """The ids of each part.  Plain letters go straight to the tokenizer's model, which is several times faster."""
        plain = [self.letters is not None and _LETTERS.fullmatch(p) is not None for p in parts]
        others = iter(self._ids([p for p, straight in zip(parts, plain) if not straight]))
        tokenize = self.tokenizer.model.tokenize
        for p, straight in zip(parts, plain):
            yield array("I", [t.id for t in tokenize(p.translate(self.letters))]).tobytes() if straight else next(others)

    def _marked(self, text: str) -> str:
        """The text with a separator between its words.  With ``spaces``, a space belongs to the word after it."""
        if self.spaces:
            return text.replace(" ", _SEPARATOR + " ").replace("\n", f"{_SEPARATOR}\n{_SEPARATOR}")
        return text.replace("\n", _SEPARATOR).replace(" ", _SEPARATOR)

    def _word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of distinct words, joined, and how many each has.

        Letters and final marks are looked up apart, as these repeat more.
        """
        cut = pc.extract_regex(words, _PLAIN)
        letters, marks = pc.struct_field(cut, "letters"), pc.struct_field(cut, "marks")
        letters = pc.coalesce(letters if self.spaces else pc.utf8_lower(letters), words)
        parts = pa.concat_arrays([letters, pc.fill_null(marks, "")]).dictionary_encode()
        found = self.parts.look_up(parts.dictionary.to_numpy(zero_copy_only=False).tolist(), self._ids_of_parts)
        size = np.fromiter(map(len, found), np.int64, len(found)) // 4
        of = parts.indices.to_numpy().reshape(2, -1).T.ravel()
        return _runs(np.frombuffer(b"".join(found), np.uint32), size, of), size[of].reshape(-1, 2).sum(axis=1)

    def _slice(self, texts: list[str]) -> list[bytes]:
        whole = pc.match_substring_regex(pa.array(texts, pa.large_string()), self.uncut).to_pylist()
        marked = [self._marked(t) for t, uncut in zip(texts, whole) if not uncut]
        cuts = pc.split_pattern(pa.array(marked, pa.large_string()), _SEPARATOR)
        words = cuts.flatten().dictionary_encode()
        ids, size = self._word_ids(words.dictionary)
        of = words.indices.to_numpy()
        ends = np.concatenate(([0], np.cumsum(size[of])))[np.concatenate(([0], np.cumsum(pc.list_value_length(cuts).to_numpy())))]
        ids = _runs(ids, size, of)
        own = (ids[lo:hi].tobytes() for lo, hi in zip(ends[:-1], ends[1:]))
        return [self._ids([t])[0] if uncut else next(own) for t, uncut in zip(texts, whole)]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; null counts as empty."""
        out, part, size = [], [], 0
        for t in texts:
            part.append(t or "")
            size += len(part[-1])
            if size >= SLICE_CHARS:
                out += self._slice(part)
                part, size = [], 0
        return out + self._slice(part) if part else out


@lru_cache(maxsize=2)
def encoder(path: str, spaces: bool) -> TextEncoder:
    """The worker process's encoder for a tokenizer file."""
    return TextEncoder(path, spaces)


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
