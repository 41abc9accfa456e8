"""Compute the exact token count of every prefix of a text using dynamic programming.

A prefix's encoding ends with the only token compatible with the last token of the prefix before
it, so its count is that shorter prefix's count plus one. A single pass computes all counts.
Truncating a text can *increase* its token count, so prefix counts cannot be derived from the tokens
of the full text. Once they are stored, truncation and token budget queries are SQL array lookups.
"""

from __future__ import annotations

import re
from array import array
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    get,
    least,
    lit,
    size,
    transform,
    when,
)

from wardlens.llm.batches import map_texts, lengths_to_offsets, unpack_strings
from wardlens.llm.pieces import ChunkMapper, is_utf8_start_byte
from wardlens.llm.vocabulary import TokenMatcher, Vocabulary

# When truncated to two characters, these pieces split into an apostrophe and a letter.
LONG_CONTRACTIONS = frozenset({"'re", "'ve", "'ll"})
WORKING_BYTES = 2 << 20


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``prefix_counts`` per ``(doc_id, text)`` row.

    The n-th element of ``prefix_counts`` is the token count of the first n code points, tokenized
    on their own. A special token's string counts as one token; no extra tokens are added.

    Null and empty texts have no tokens or prefixes. Each row is counted in full and independently,
    including duplicates and rows with a null ``doc_id``. Other columns are ignored. Empty input
    returns an empty DataFrame. Long texts are processed in slices and need about ten times their
    size in memory.
    """
    get_counter = vocabulary.in_workers(docs.sparkSession, PrefixCounter)
    schema = "n_bytes long, n_tokens long, prefix_counts array<int>"
    return map_texts(docs, lambda texts: get_counter().count(texts), schema)


def tokens_in_prefix(n_chars: Column | int) -> Column:
    """Look up the token count in ``prefix_counts`` after truncating to at most ``n_chars`` code points."""
    last_index = least(lit(n_chars), size("prefix_counts")).cast("int") - 1
    return coalesce(get("prefix_counts", last_index), lit(0)).cast("long")


def longest_prefix_within(budget: Column | int) -> Column:
    """Return the length, in code points, of the longest prefix with at most ``budget`` tokens.

    Requires the columns produced by :func:`count_tokens`.
    """
    valid_lengths = transform(
        "prefix_counts", lambda count, i: when(count <= budget, i + 1)
    )
    max_length = coalesce(array_max(valid_lengths), lit(0))
    full_text_fits = col("n_tokens") <= budget
    return (
        when(full_text_fits, size("prefix_counts")).otherwise(max_length).cast("long")
    )


class PrefixCounter:
    """Computes prefix token counts for batches of texts."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._search = TokenMatcher(vocabulary)
        self._chunker = ChunkMapper(self._count_chunk)
        special_tokens = sorted(
            (text.encode() for text in vocabulary.specials), key=len, reverse=True
        )
        self._special = re.compile(b"|".join(map(re.escape, special_tokens)) or b"(?!)")

    def count(self, texts: pa.Array) -> list[pa.Array]:
        """Return the byte count, token count and prefix counts of each text."""
        data, offsets = unpack_strings(texts)
        special_spans = [
            match.span()
            for start, end in pairwise(offsets.tolist())
            for match in self._special.finditer(data, start, end)
        ]
        deltas = self._steps(
            data, np.array([*offsets, *(end for _, end in special_spans)])
        )
        # A special token counts as regular text until its last byte, where it becomes one token.
        for start, end in special_spans:
            deltas[end - 1] = 1 - deltas[start : end - 1].sum()

        is_char_end = np.append(is_utf8_start_byte(data), True)[1:]
        n_tokens, n_chars = [], []
        for start, end in pairwise(offsets.tolist()):
            n_tokens.append(deltas[start:end].sum())
            n_chars.append(np.count_nonzero(is_char_end[start:end]))
            deltas[start:end].cumsum(dtype=deltas.dtype, out=deltas[start:end])
        list_offsets = pa.array(lengths_to_offsets(n_chars), pa.int32())
        return [
            pa.array(np.diff(offsets)),
            pa.array(n_tokens, pa.int64()),
            pa.ListArray.from_arrays(list_offsets, deltas[is_char_end]),
        ]

    def _steps(self, data: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
        """Compute the token count delta for each byte, in slices aligned to chunk boundaries."""
        deltas = np.zeros(len(data), np.intc)
        start = 0
        slice_size = WORKING_BYTES
        while start < len(data):
            end = min(start + slice_size, len(data))
            while end < len(data) and not is_utf8_start_byte(data[end]):
                end += 1
            inner_boundaries = (
                boundaries[(start < boundaries) & (boundaries < end)] - start
            )
            chunk_offsets = self._chunker.cuts(
                data[start:end], np.append(inner_boundaries, end - start)
            )
            # The last chunk may continue in the next slice. If it is the only one, double the slice size.
            chunk_offsets = chunk_offsets if end == len(data) else chunk_offsets[:-1]
            if len(chunk_offsets) == 1:
                slice_size *= 2
                continue
            chunk_counts = self._chunker.apply(data[start:], chunk_offsets)[0].view(
                np.intc
            )
            deltas[start : start + chunk_offsets[-1]] = np.diff(
                chunk_counts, prepend=np.intc(0)
            )
            deltas[start + chunk_offsets[:-1]] = chunk_counts[chunk_offsets[:-1]]
            start = start + chunk_offsets[-1]
            slice_size = WORKING_BYTES
        return deltas

    def _count_chunk(self, chunk: bytes) -> bytes:
        pieces = self._chunker.pieces(chunk)
        counts = []
        for piece in pieces:
            counts += self._count_piece(piece, counts[-1] if counts else 0)
            if piece in LONG_CONTRACTIONS:
                counts[-2] = counts[-3] + 1
        if len(pieces) > 1:
            # The last whitespace character attaches to the next piece, unless the text ends there.
            whitespace = self._chunker.leading_space(chunk)
            counts[: len(whitespace)] = self._count_piece(whitespace, 0)
        return array("i", counts).tobytes()

    def _count_piece(self, piece: str, base_count: int) -> list[int]:
        matcher = self._search
        compatible = matcher.compatible
        stride = matcher.stride
        counts = [base_count]
        last_tokens = [matcher.start]
        next_position = 0
        for position, (token, length) in matcher.occurrences(piece):
            if (
                position == next_position
                and compatible[last_tokens[-length] * stride + token]
            ):
                counts.append(counts[-length] + 1)
                last_tokens.append(token)
                next_position += 1
        return counts[1:]
