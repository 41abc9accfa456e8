"""Linear-time byte-level BPE encoding and decoding.

At each position, the encoder tries the longest matching token and falls back to shorter ones until
one is compatible with the previous token. A prefix has only one valid encoding, so a position with
no valid continuation is pruned permanently. The encoder therefore advances and backtracks from each
position at most once.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wardlens.llm.batches import (
    map_texts,
    lengths_to_offsets,
    pack_strings,
    unpack_strings,
)
from wardlens.llm.pieces import ChunkMapper
from wardlens.llm.vocabulary import TokenMatcher, Vocabulary
from wardlens.operators.tasks import map_batches

TOKEN_ID_DTYPE = np.dtype("<u4")


def encode_documents(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Encode ``(doc_id, text)`` rows into ``doc_id``, ``n_tokens`` and ``token_ids``.

    The IDs match ``tiktoken``. ``token_ids`` is an array or, if ``packed``, a binary value of
    little-endian unsigned 32-bit integers. ``round_trip`` adds ``decoded``, the IDs decoded back to
    bytes. Special token strings are treated as ordinary text.

    Null and empty texts have no tokens. Each row is encoded independently and without truncation,
    including duplicates and rows with a null ``doc_id``. Other columns are ignored, and empty input
    produces empty output.
    """
    get_codec = vocabulary.in_workers(docs_df.sparkSession, BpeCodec)

    def encode(texts: pa.Array) -> list[pa.Array]:
        ids, doc_offsets = get_codec().encode(texts)
        if packed:
            token_ids = pack_strings(ids, doc_offsets * TOKEN_ID_DTYPE.itemsize)
        else:
            token_ids = pa.ListArray.from_arrays(
                pa.array(doc_offsets, pa.int32()), ids.astype(np.int32)
            )
        decoded = [get_codec().decode(ids, doc_offsets)] if round_trip else []
        return [pa.array(np.diff(doc_offsets)), token_ids, *decoded]

    columns = f"n_tokens long, token_ids {'binary' if packed else 'array<int>'}"
    return map_texts(
        docs_df, encode, columns + (", decoded binary" if round_trip else "")
    )


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode array or packed ``token_ids``, returning ``doc_id`` and the ``decoded`` bytes.

    Null decodes to empty bytes. An out-of-vocabulary ID raises an error.
    """
    get_codec = vocabulary.in_workers(encoded_df.sparkSession, BpeCodec)

    def decode(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        doc_ids, token_ids = batch.columns
        if pa.types.is_list(token_ids.type):
            ids = token_ids.flatten().to_numpy()
            doc_offsets = lengths_to_offsets(
                token_ids.value_lengths().fill_null(0).to_numpy()
            )
        else:
            data, byte_offsets = unpack_strings(token_ids.fill_null(b""))
            ids = data.view(TOKEN_ID_DTYPE)
            doc_offsets = byte_offsets // TOKEN_ID_DTYPE.itemsize
        yield pa.record_batch(
            {"doc_id": doc_ids, "decoded": get_codec().decode(ids, doc_offsets)}
        )

    tokens_df = encoded_df.select("doc_id", "token_ids")
    return map_batches(
        tokens_df, decode, StructType([tokens_df.schema[0]]).add("decoded", "binary")
    )


class BpeCodec:
    """Encodes and decodes batches of texts, using a flat ID array with per-document offsets."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._ids = vocabulary.ids
        self._search = TokenMatcher(vocabulary)
        self._chunker = ChunkMapper(self._encode_chunk)
        tokens = self._search.tokens
        self._lengths = list(map(len, tokens))
        self._shorter = list(map(self._longest_proper_prefix, tokens))
        self._bytes = pa.array(
            [t.encode("latin-1") or None for t in tokens], pa.large_binary()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets that delimit each text."""
        data, doc_offsets = unpack_strings(texts)
        chunk_offsets = self._chunker.cuts(data, doc_offsets)
        ids, byte_offsets = self._chunker.apply(data, chunk_offsets)
        return (
            ids.view(TOKEN_ID_DTYPE),
            byte_offsets[np.searchsorted(chunk_offsets, doc_offsets)]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def decode(self, ids: np.ndarray, doc_offsets: np.ndarray) -> pa.Array:
        """Decode token IDs into one binary value per document."""
        tokens = self._bytes.take(ids)
        if tokens.null_count:
            raise IndexError("A token id is not in the vocabulary")
        data, byte_offsets = unpack_strings(tokens)
        return pack_strings(data, byte_offsets[doc_offsets])

    def _encode_chunk(self, chunk: bytes) -> bytes:
        ids = []
        for piece in self._chunker.pieces(chunk):
            ids += [self._ids[piece]] if piece in self._ids else self._backtrack(piece)
        return struct.pack(f"<{len(ids)}I", *ids)

    def _backtrack(self, piece: str) -> list[int]:
        matcher = self._search
        lengths = self._lengths
        prefix_ids = self._shorter
        size = len(piece)
        compatible = matcher.compatible
        stride = matcher.stride
        longest_match = [None] * (size + 1)
        for last_pos, (token, length) in matcher.occurrences(piece):
            longest_match[last_pos + 1 - length] = token

        stack = [matcher.start]
        dead_ends = set()
        pos = 0
        token = longest_match[0]
        while pos < size:
            if token is None:
                dead_ends.add(pos)
                token = stack.pop()
                pos -= lengths[token]
                token = prefix_ids[token]
            elif (
                pos + lengths[token] not in dead_ends
                and compatible[stack[-1] * stride + token]
            ):
                stack.append(token)
                pos += lengths[token]
                token = longest_match[pos]
            else:
                token = prefix_ids[token]
        return stack[1:]

    def _longest_proper_prefix(self, token: str) -> int | None:
        prefixes = (token[:length] for length in range(len(token) - 1, 0, -1))
        return next(
            (self._ids[prefix] for prefix in prefixes if prefix in self._ids), None
        )
