"""Pre-tokenization: split texts into the pieces that byte-level BPE encodes independently.

Running the split pattern over every text would cost more than the encoding itself. Texts are
therefore first chunked, using vectorised operations, at boundaries where the pattern always splits.
Most chunks are words that are already cached; only cache misses go through the regex and encoder.

Letter classification varies by Unicode version, so the patterns run on the regex engine of
``tokenizers``, which has the same Unicode tables that the public tokenizers use.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from itertools import takewhile

import numpy as np
import pyarrow as pa
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from wardlens.llm.batches import pack_strings, unpack_strings
from wardlens.llm.vocabulary import BoundedCache

# The split pattern used by GPT-2 and tokenizers derived from it.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
UNSEEN, SPACE, LETTER, NUMBER, OTHER = range(5)
CHAR_CLASS_PATTERNS = {SPACE: r"\s", LETTER: r"\p{L}", NUMBER: r"\p{N}"}
MAX_CACHE_BYTES = 96 << 20
CACHE_ENTRY_BYTES = 120


class BoundaryFinder:
    """Finds the boundaries where the split pattern is guaranteed to split."""

    def __init__(self) -> None:
        self._kinds = np.full(sys.maxunicode + 1, UNSEEN, np.uint8)

    def cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return chunk boundaries in UTF-8 ``data`` as byte offsets, including ``text_offsets``.

        A piece ends wherever a run of letters, digits or symbols is followed by another character
        class, unless an apostrophe may start a contraction. This also holds for any prefix of the
        text, and it means whitespace only appears at the start of a chunk.
        """
        code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
        char_classes = self._kinds_of(code_points)
        prev_class = char_classes[:-1]
        next_class = char_classes[1:]
        contraction = (code_points[:-1] == ord("'")) & (next_class == LETTER)
        char_split_mask = np.ones(len(code_points), bool)
        char_split_mask[1:] = (
            (prev_class != next_class) & (prev_class != SPACE) & ~contraction
        )
        byte_split_mask = np.zeros(len(data) + 1, bool)
        byte_split_mask[:-1][is_utf8_start_byte(data)] = char_split_mask
        byte_split_mask[text_offsets] = True
        return np.flatnonzero(byte_split_mask)

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        """Return each code point's character class, computing and caching it on first use."""
        char_classes = self._kinds[code_points]
        if not len(unseen := np.unique(code_points[char_classes == UNSEEN])):
            return char_classes
        self._kinds[unseen] = OTHER
        for char_class, pattern in CHAR_CLASS_PATTERNS.items():
            for character in _compile_findall(pattern)("".join(map(chr, unseen))):
                self._kinds[ord(character)] = char_class
        return self._kinds[code_points]


class ChunkMapper(BoundaryFinder):
    """Applies the bytes-to-bytes function ``compute`` to each distinct chunk, caching results."""

    def __init__(self, compute: Callable[[bytes], bytes]) -> None:
        super().__init__()
        self._results = BoundedCache(
            compute, MAX_CACHE_BYTES, lambda chunk: CACHE_ENTRY_BYTES + 5 * len(chunk)
        )
        self._split = _compile_findall(SPLIT_PATTERN)

    def apply(
        self, data: np.ndarray, chunk_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated results of all chunks and the byte offsets that delimit them."""
        chunks = pack_strings(data, chunk_offsets).dictionary_encode()
        distinct = chunks.dictionary.to_numpy(zero_copy_only=False)
        results = pa.array(
            list(map(self._results.__getitem__, distinct)), pa.large_binary()
        )
        return unpack_strings(results.take(chunks.indices))

    def pieces(self, chunk: bytes) -> list[str]:
        """Return the matches of the split pattern, with their bytes decoded as Latin-1."""
        if chunk.removeprefix(b" ").isalpha():
            return [chunk.decode("latin-1")]
        return [
            piece.encode().decode("latin-1") for piece in self._split(chunk.decode())
        ]

    def leading_space(self, chunk: bytes) -> str:
        """Return a chunk's leading whitespace, in the same Latin-1 form as :meth:`pieces`."""
        spaces = takewhile(
            lambda character: self._kinds[ord(character)] == SPACE, chunk.decode()
        )
        return "".join(spaces).encode().decode("latin-1")


def is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that start a code point."""
    return (data & 0xC0) != 0x80


def _compile_findall(pattern: str) -> Callable[[str], list[str]]:
    """Compile ``pattern`` into a function that returns all its matches in a text."""
    pre_tokenize = Split(Regex(pattern), "removed", invert=True).pre_tokenize_str
    return lambda text: [match for match, _ in pre_tokenize(text)]
