"""Byte-level BPE vocabularies and a compatibility check for adjacent tokens.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair, encoded on its
own, yields the same two tokens. Encoding can therefore search the tokens that occur in a text
instead of merging repeatedly. Bytes are represented as Latin-1 characters so that an Aho-Corasick
string automaton can match them.
"""

from __future__ import annotations

import base64
import json
import math
from collections.abc import Callable, Hashable
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path
from typing import Any, Self, TypeVar

import ahocorasick
from pyspark.sql import SparkSession

Tool = TypeVar("Tool")

PAIR_CACHE_SIZE = 600_000
# Bytes that map to themselves in a tokenizer file. The rest map to U+0100 onwards, in order.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


@dataclass(frozen=True)
class Vocabulary:
    """The token ids, merge ranks and special tokens of a byte-level BPE tokenizer."""

    ids: dict[str, int]
    merges: dict[tuple[str, str], int]
    specials: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if any(chr(byte) not in self.ids for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @classmethod
    def from_ranks(cls, path: str | Path) -> Self:
        """Read a ``.tiktoken`` file, where two tokens can merge if their concatenation is a token."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        ids = {
            base64.b64decode(token).decode("latin-1"): int(rank)
            for token, rank in lines
        }
        merges = {
            (token[:split], token[split:]): rank
            for token, rank in ids.items()
            for split in range(1, len(token))
            if token[:split] in ids and token[split:] in ids
        }
        return cls(ids, merges)

    @classmethod
    def from_tokenizer_json(cls, path: str | Path) -> Self:
        """Read a ``tokenizers`` JSON file. Raise unless it defines plain byte-level BPE."""
        config = json.loads(Path(path).read_bytes())
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        unsupported = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            (model["type"], pre_tokenizer.get("type"), config["normalizer"])
            != ("BPE", "ByteLevel", None)
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(model.get(option) for option in unsupported)
            or any(
                token[flag]
                for token in added_tokens
                for flag in ("single_word", "lstrip", "rstrip")
            )
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        byte_decoder = dict(
            enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)), 0x100)
        )
        specials = tuple(token["content"] for token in added_tokens)
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = {
            (left.translate(byte_decoder), right.translate(byte_decoder)): rank
            for rank, (left, right) in enumerate(pairs)
        }
        regular_tokens = (
            entry for entry in model["vocab"].items() if entry[0] not in specials
        )
        return cls(
            {token.translate(byte_decoder): i for token, i in regular_tokens},
            merges,
            specials,
        )

    def in_workers(
        self, spark: SparkSession, factory: Callable[[Self], Tool]
    ) -> Callable[[], Tool]:
        """Broadcast the vocabulary and return a getter that lazily builds ``factory(vocabulary)``.

        Each worker process builds the instance once, so its caches are reused across tasks.
        """
        broadcast = spark.sparkContext.broadcast({"fields": vars(self)})

        def get_or_create() -> Tool:
            state = broadcast.value
            if "tool" not in state:
                state["tool"] = factory(Vocabulary(**state["fields"]))
            return state["tool"]

        return get_or_create


class BoundedCache(dict):
    """A memoization cache that evicts all entries once their total cost exceeds ``capacity``."""

    def __init__(
        self,
        compute: Callable[[Any], Any],
        capacity: int,
        cost: Callable[[Any], int] = lambda _: 1,
    ) -> None:
        self.compute = compute
        self.capacity = capacity
        self.cost = cost
        self.spent = 0

    def __missing__(self, key: Hashable) -> Any:
        if self.spent > self.capacity:
            self.clear()
            self.spent = 0
        self.spent += self.cost(key)
        result = self[key] = self.compute(key)
        return result


class TokenMatcher:
    """Finds the vocabulary tokens in a string and checks which of them can be adjacent.

    ``occurrences(piece)`` yields ``(last byte index, (id, length))`` in ascending position order.
    ``compatible[left * stride + right]`` is true if the two ids can be adjacent; ``start`` is the
    id of the empty sentinel token that precedes a piece.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.start = max(vocabulary.ids.values()) + 1
        self.stride = self.start + 1
        self.tokens = [""] * self.stride
        automaton = ahocorasick.Automaton()
        for token, token_id in vocabulary.ids.items():
            self.tokens[token_id] = token
            automaton.add_word(token, (token_id, len(token)))
        automaton.make_automaton()
        self.occurrences = automaton.iter
        self.compatible = BoundedCache(self._stay_apart, PAIR_CACHE_SIZE)
        self._merges = vocabulary.merges

    def _stay_apart(self, pair: int) -> bool:
        """Check whether BPE-encoding the bytes of two tokens yields the same two tokens."""
        left, right = (self.tokens[token_id] for token_id in divmod(pair, self.stride))
        get_rank, no_merge = self._merges.get, math.inf
        parts, n_left = list(left + right), len(left)
        ranks = [get_rank(bigram, no_merge) for bigram in pairwise(parts)]
        while ranks and (min_rank := min(ranks)) < no_merge:
            idx = ranks.index(min_rank)
            if idx == n_left - 1:
                return False
            n_left -= idx < n_left
            parts[idx] += parts.pop(idx + 1)
            del ranks[idx]
            if idx:
                ranks[idx - 1] = get_rank((parts[idx - 1], parts[idx]), no_merge)
            if idx < len(ranks):
                ranks[idx] = get_rank((parts[idx], parts[idx + 1]), no_merge)
        return len(parts) == 1 + bool(left)
