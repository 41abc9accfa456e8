"""Per-task cross-tokenizer alignment: encode texts with two tokenizers and group the tokens.

Texts are split into chunks at positions that are always token boundaries for both tokenizers.
Alignment groups cannot span these boundaries, so each distinct chunk is encoded and aligned once,
and the results are aggregated per text.
"""

from __future__ import annotations

import json
from functools import cached_property, partial
from itertools import batched, chain
from pathlib import Path
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from wardlens.functions.arrow import to_vector
from wardlens.llm.batches import lengths_to_offsets, pack_strings, unpack_strings
from wardlens.llm.pieces import CACHE_ENTRY_BYTES, MAX_CACHE_BYTES, BoundaryFinder
from wardlens.llm.vocabulary import Vocabulary

TOKEN_IDS_TYPE = pa.list_(pa.int32())
NO_MATCH = -1
CHUNKS_PER_CALL = 16
# Separators between ids of one tokenizer, between A's and B's ids, and between groups.
SEPARATORS = ",|;"
# Repeated spaces, a ligature and a combining accent, which a normaliser would change.
UNNORMALISED_TEXT = " a  \ufb01 e\u0301 "


class TokenizerFiles(NamedTuple):
    """The contents of a byte-level BPE file (A) and of a SentencePiece model (B)."""

    byte_level: str
    byte_level_tokens: dict[int, bytes]
    pieces: bytes

    @classmethod
    def read(cls, byte_level_path: str | Path, sentencepiece_path: str | Path) -> Self:
        """Read both files. Raise if a tokenizer normalises text, which prevents alignment."""
        ids = Vocabulary.from_tokenizer_json(byte_level_path).ids
        model_proto = Path(sentencepiece_path).read_bytes()
        normalised = SentencePieceProcessor(model_proto=model_proto).normalize(
            UNNORMALISED_TEXT
        )
        if normalised.replace("▁", " ") != f" {UNNORMALISED_TEXT}":
            raise ValueError(
                f"{sentencepiece_path} must add a leading space and change nothing else"
            )
        tokens = {token_id: token.encode("latin-1") for token, token_id in ids.items()}
        overrides = {"added_tokens": [], "truncation": None, "padding": None}
        byte_level = json.loads(Path(byte_level_path).read_bytes()) | overrides
        return cls(json.dumps(byte_level), tokens, model_proto)


class TokenizerPair:
    """The two loaded tokenizers. A pair of token ids is packed as ``a * stride + b``.

    ``twin[a]`` is the id of B's token with the same bytes, or ``NO_MATCH``. If both a regular piece
    and a byte-fallback token match, the regular piece is used, since that is what B emits.
    """

    def __init__(self, files: TokenizerFiles) -> None:
        self._a = Tokenizer.from_str(files.byte_level)
        self._b = SentencePieceProcessor(model_proto=files.pieces)
        self.stride = self._b.vocab_size()
        a_tokens = [
            files.byte_level_tokens.get(i, b"") for i in range(self._a.get_vocab_size())
        ]
        b_tokens = list(map(self._piece_bytes, range(self.stride)))
        self.a_lengths = np.array(list(map(len, a_tokens)))
        self.b_lengths = np.array(list(map(len, b_tokens)))
        self._b_tokens = pa.array(b_tokens)

        fallbacks_first = sorted(range(self.stride), key=self._b.is_byte, reverse=True)
        b_id_by_bytes = {b_tokens[i]: i for i in fallbacks_first if b_tokens[i]}
        self.twin = np.array([b_id_by_bytes.get(token, NO_MATCH) for token in a_tokens])
        self._within_piece = np.zeros((256, 256), bool)
        piece_bytes, offsets = unpack_strings(self._b_tokens)
        interior = np.delete(np.arange(len(piece_bytes) + 1), offsets)
        self._within_piece[piece_bytes[interior - 1], piece_bytes[interior]] = True
        # B prepends a space to each chunk. A non-merging prefix character isolates it if unwanted.
        self._lead = next(
            chr(byte) for byte in range(1, 128) if not self._within_piece[byte].any()
        )
        self._n_lead_ids = len(self._b.encode(self._lead))
        self._cutter = BoundaryFinder()
        self._remembered = {}
        self._remembered_bytes = 0

    def is_twin(self, pairs: np.ndarray) -> np.ndarray:
        """Return a mask of the packed id pairs whose tokens match according to ``twin``."""
        a_ids, b_ids = np.divmod(pairs, self.stride)
        return self.twin[a_ids] == b_ids

    def align(self, texts: pa.Array) -> Alignment:
        """Prepend a space to each text and align its two tokenizations."""
        data, offsets = unpack_strings(pc.utf8_replace_slice(texts, 0, 0, " "))
        splits = self._cutter.cuts(data, offsets)
        # B cannot merge two adjacent bytes unless they are also adjacent in one of its pieces.
        is_shared = np.ones(len(splits), bool)
        is_shared[1:-1] = ~self._within_piece[
            data[splits[1:-1] - 1], data[splits[1:-1]]
        ]
        is_shared[np.searchsorted(splits, offsets)] = True
        chunks = pack_strings(data, splits[is_shared]).dictionary_encode()
        encoded = self._encoded(chunks.dictionary)
        text_offsets = np.searchsorted(splits[is_shared], offsets)
        return Alignment(
            self, encoded, chunks.indices.to_numpy(), text_offsets, np.diff(offsets) > 1
        )

    @cached_property
    def numerals(self) -> pa.Array:
        """Lookup table of every token id as a decimal string, once per trailing separator."""
        ids = range(max(len(self.twin), self.stride))
        return pa.array(
            [f"{i}{sep}" for i in ids for sep in SEPARATORS], pa.large_string()
        )

    def _encoded(self, chunks: pa.Array) -> pa.Array:
        """Return the encodings of distinct chunks, tokenizing only the cache misses."""
        if self._remembered_bytes > MAX_CACHE_BYTES:
            self._remembered, self._remembered_bytes = {}, 0
        keys = to_vector(chunks)
        cached = pa.array(list(map(self._remembered.get, keys)), pa.binary())
        if not cached.null_count:
            return cached
        is_miss = cached.is_null()
        encoded = self._encode(chunks.filter(is_miss))
        self._remembered.update(zip(keys[to_vector(is_miss)], to_vector(encoded)))
        self._remembered_bytes += len(encoded) * CACHE_ENTRY_BYTES + 2 * encoded.nbytes
        return pc.replace_with_mask(cached, is_miss, encoded)

    def _encode(self, chunks: pa.Array) -> pa.Array:
        """Encode each chunk as A's ids followed by the bitwise complements of B's ids.

        The encoding is empty if the tokens do not round-trip to the chunk. Only B needs checking,
        because A has a token for every byte and does not normalise.
        """
        texts = to_vector(chunks.view(pa.string())).tolist()
        encode = partial(self._a.encode, is_pretokenized=True, add_special_tokens=False)
        a_batches = (encode(batch).ids for batch in batched(texts, CHUNKS_PER_CALL))
        a_ids = np.fromiter(chain.from_iterable(a_batches), np.int32)
        a_offsets = np.searchsorted(
            lengths_to_offsets(self.a_lengths[a_ids]), unpack_strings(chunks)[1]
        )

        space_mask = [text[0] == " " and text != " " for text in texts]
        b_inputs = [
            text[1:] if has_space else self._lead + text
            for text, has_space in zip(texts, space_mask)
        ]
        b_outputs = zip(self._b.encode(b_inputs, num_threads=1), space_mask)
        id_lists = pa.array(
            [
                ids if has_space else ids[self._n_lead_ids :]
                for ids, has_space in b_outputs
            ],
            TOKEN_IDS_TYPE,
        )
        b_ids = id_lists.values.to_numpy()
        b_offsets = id_lists.offsets.to_numpy().astype(np.int64)
        is_lossless = pc.equal(
            _concat_strings(self._b_tokens.take(b_ids), b_offsets), chunks
        )
        packed_ids = pack_strings(a_ids, 4 * a_offsets), pack_strings(
            ~b_ids, 4 * b_offsets
        )
        return pc.if_else(
            is_lossless, pc.binary_join_element_wise(*packed_ids, b""), b""
        )

    def _piece_bytes(self, token_id: int) -> bytes:
        piece = self._b.id_to_piece(token_id)
        if self._b.is_byte(token_id):
            return bytes.fromhex(piece[3:-1])
        is_special = self._b.is_control(token_id) or self._b.is_unknown(token_id)
        return b"" if is_special else piece.replace("▁", " ").encode()


class ChunkEncoding(NamedTuple):
    """One tokenizer's concatenated ids for the distinct chunks, with an end-of-group mask."""

    ids: np.ndarray
    closes: np.ndarray

    def groups(self) -> np.ndarray:
        """Return the group index of each token."""
        return lengths_to_offsets(self.closes)[:-1]

    def tallied(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the group index, token id and count for each distinct (group, id) pair."""
        keys, counts = np.unique(self.groups() << 32 | self.ids, return_counts=True)
        return keys >> 32, keys & 0xFFFFFFFF, counts


class Alignment:
    """Alignment groups and token links for a batch of texts.

    ``pairs`` holds the linked id pairs of the distinct chunks, and ``times`` holds the link count
    of each entry. Storing counts avoids quadratic cost on long runs of identical tokens.
    """

    def __init__(
        self,
        tokenizers: TokenizerPair,
        encoded: pa.Array,
        chunk_indices: np.ndarray,
        text_offsets: np.ndarray,
        has_text: np.ndarray,
    ) -> None:
        self._tokenizers = tokenizers
        self._chunks = chunk_indices
        self._firsts = text_offsets
        data, byte_offsets = unpack_strings(encoded)
        ids = data.view(np.int32)
        self._token_bounds = byte_offsets // 4
        is_lossless = np.diff(self._token_bounds) > 0
        self._aligned = has_text & np.logical_and.reduceat(
            is_lossless[chunk_indices], text_offsets[:-1]
        )

        a_ids, b_ids = ids[ids >= 0], ~ids[ids < 0]
        a_ends = tokenizers.a_lengths[a_ids].cumsum()
        b_ends = tokenizers.b_lengths[b_ids].cumsum()
        self._a = ChunkEncoding(a_ids, np.isin(a_ends, b_ends, kind="table"))
        self._b = ChunkEncoding(b_ids, np.isin(b_ends, a_ends, kind="table"))
        self._a_bounds = lengths_to_offsets(ids >= 0)[self._token_bounds]
        self._group_bounds = lengths_to_offsets(self._a.closes)[self._a_bounds]

        a_groups, a_distinct_ids, a_counts = self._a.tallied()
        b_groups, b_distinct_ids, b_counts = self._b.tallied()
        left, right = _members(lengths_to_offsets(np.bincount(b_groups)), a_groups)
        self.pairs = a_distinct_ids[left] * tokenizers.stride + b_distinct_ids[right]
        self.times = a_counts[left] * b_counts[right]
        self._pair_bounds = np.searchsorted(a_groups[left], self._group_bounds)

    def sizes(self) -> list[np.ndarray]:
        """Return per-text counts of A's tokens, B's tokens, groups and links."""
        offsets = (
            self._a_bounds,
            self._token_bounds - self._a_bounds,
            self._group_bounds,
        )
        return [*map(self._per_text, offsets), self.sum_over_links(1)]

    def sum_over_links(self, values: np.ndarray | int) -> np.ndarray:
        """Sum ``values`` (a scalar, or one per entry of ``pairs``) over the links of each text."""
        return self._per_text(
            lengths_to_offsets(values * self.times)[self._pair_bounds]
        )

    def uses(self, pair_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index (ascending), pair and link count for the selected ``pairs``.

        Within a text, a pair is listed once for each distinct chunk that contains it.
        """
        offsets = lengths_to_offsets(pair_mask)[self._pair_bounds]
        text_indices = np.arange(len(self._aligned)).repeat(np.diff(self._firsts))
        chunk_mask = self._aligned[text_indices] & (np.diff(offsets) > 0)[self._chunks]
        keys, chunk_counts = np.unique(
            (text_indices << 32 | self._chunks)[chunk_mask], return_counts=True
        )
        key_idx, pair_idx = _members(offsets, keys & 0xFFFFFFFF)
        pairs = self.pairs[pair_mask]
        link_counts = self.times[pair_mask]
        return (
            (keys >> 32)[key_idx],
            pairs[pair_idx],
            link_counts[pair_idx] * chunk_counts[key_idx],
        )

    def notation(self) -> pa.Array:
        """Format each text's groups, in order, as ``a1,a2|b1;a3|b2,b3``."""
        a, b = self._a, self._b
        a_group_ends = np.flatnonzero(a.closes) + 1
        b_group_starts = np.append(0, np.flatnonzero(b.closes) + 1)
        lookup_idx = np.zeros(len(a.ids) + len(b.ids), np.int64)
        lookup_idx[np.arange(len(a.ids)) + b_group_starts[a.groups()]] = (
            3 * a.ids + a.closes
        )
        lookup_idx[np.arange(len(b.ids)) + a_group_ends[b.groups()]] = (
            3 * b.ids + 2 * b.closes
        )
        by_chunk = _concat_strings(
            self._tokenizers.numerals.take(lookup_idx), self._token_bounds
        )
        by_text = _concat_strings(by_chunk.take(self._chunks), self._firsts).view(
            pa.string()
        )
        return pc.if_else(self._aligned, pc.ascii_rtrim(by_text, SEPARATORS[-1]), "")

    def _per_text(self, chunk_offsets: np.ndarray) -> np.ndarray:
        chunk_totals = np.diff(chunk_offsets)[self._chunks]
        return np.add.reduceat(chunk_totals, self._firsts[:-1]) * self._aligned


def _members(
    offsets: np.ndarray, segments: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Explode the selected segments into arrays of (index in ``segments``, element position)."""
    lengths = np.diff(offsets)[segments]
    parents = np.arange(len(segments)).repeat(lengths)
    return (
        parents,
        np.arange(len(parents))
        + (offsets[segments] - lengths_to_offsets(lengths)[:-1])[parents],
    )


def _concat_strings(strings: pa.Array, group_offsets: np.ndarray) -> pa.Array:
    data, offsets = unpack_strings(strings)
    return pack_strings(data, offsets[group_offsets])
