"""Compute word shingles and their approximate document frequencies.

Shuffling one row per shingle would move many times the size of the corpus. Instead, documents are
hashed into buckets of a few megabytes. Each bucket sends its distinct shingles, as four-byte
hashes, to the reducers that own their hash ranges, and receives a one-byte frequency grade for
each. Buckets and reducers scale in number rather than size. When there are so many reducers that
these messages would be tiny, an intermediate relay stage batches them first.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlens.functions.arrow import ArrowColumn
from wardlens.llm.batches import lengths_to_offsets, pack_strings, unpack_strings
from wardlens.llm.columns import text_or_empty
from wardlens.llm.groups import row_key, split_hot_keys
from wardlens.operators.tasks import TASK_ID, group_by_task
from wardlens.runtime import checkpoint

PACK_BYTES = 6 << 20
MAX_DIRECT_COUNTERS = 16_384
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
MAX_COUNT = np.iinfo(np.uint16).max

REQUEST_SCHEMA = f"{TASK_ID} int, sender int, hashes binary, counts binary"
RESPONSE_SCHEMA = f"{TASK_ID} int, sender int, grades binary"


def map_shingle_sets(
    docs: DataFrame,
    width: int,
    map_fn: Callable[[np.ndarray, np.ndarray], dict],
    columns: str,
) -> DataFrame:
    """Return ``row_key``, a unique ``node`` and the ``columns`` produced by ``map_fn`` for each row.

    ``map_fn`` receives a document's sorted shingle hashes and their grades (log2 document
    frequencies). A shingle of grade ``g`` occurs in about ``2 ** g`` documents and has the same
    grade in all of them. Grade 0 guarantees that it occurs in no other document.
    """
    n_bytes = docs.agg(F.sum(octet_length(text_or_empty()) + 32)).first()[0] or 0
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(math.ceil(n_bytes / PACK_BYTES), parallelism)
    texts = assign_buckets(docs, n_buckets)
    result_schema = StructType.fromDDL(f"node long, {columns}")
    arrow_schema = to_arrow_schema(result_schema)

    def map_bucket(key: tuple, rows: pa.Table, responses: pa.Table) -> pa.Table:
        hashes, offsets = shingle_sets(rows["text"], width)
        grades = _concat_grades(responses)[np.unique(hashes, return_inverse=True)[1]]
        records = [
            {"node": node, **map_fn(hashes[start:end], grades[start:end])}
            for node, (start, end) in enumerate(pairwise(offsets), key[0].as_py() << 32)
        ]
        return pa.Table.from_pylist(records, arrow_schema).add_column(
            0, "row_key", rows["row_key"]
        )

    responses_df = _compute_grades_by_bucket(texts, width, n_buckets)
    return (
        group_by_task(texts, n_buckets)
        .cogroup(group_by_task(responses_df, n_buckets))
        .applyInArrow(map_bucket, StructType([texts.schema["row_key"], *result_schema]))
    )


def assign_buckets(docs: DataFrame, n_buckets: int) -> DataFrame:
    """Return each row's ``row_key``, ``text`` and a bucket ID that is stable across recomputation.

    Duplicate rows differ only by position, so hot keys are bucketed by position and checkpointed.
    """

    def with_bucket_id(df: DataFrame, bucket_key: Column) -> DataFrame:
        texts = df.select(row_key("text"), text_or_empty().cast("binary").alias("text"))
        return texts.withColumn(
            TASK_ID, pmod(xxhash64(bucket_key), lit(n_buckets)).cast("int")
        )

    regular_df, hot_df = split_hot_keys(docs)
    texts = with_bucket_id(regular_df, col("row_key"))
    if hot_df is None:
        return texts
    return texts.union(
        checkpoint(with_bucket_id(hot_df, monotonically_increasing_id()))
    )


def shingle_sets(texts: ArrowColumn, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array plus offsets.

    ASCII letters are lowercased. A text with fewer than ``width`` words forms a single shingle.
    """
    word_hashes, n_words = _word_hashes(texts)
    # Zero-pad each text so shingles never span two texts and short texts still fill one shingle.
    starts = lengths_to_offsets(n_words + width - 1)
    padded = np.zeros(starts[-1] + width, np.uint64)
    shifts = np.repeat(np.arange(len(n_words)) * (width - 1), n_words)
    padded[np.arange(len(word_hashes)) + shifts] = word_hashes
    hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(width):
        hashes += padded[offset : offset + len(hashes)]
        hashes *= HASH_MULTIPLIER
        hashes ^= hashes >> 29

    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    hash_sets = [
        _deduplicate_sorted(hashes[start : start + n])
        for start, n in zip(starts, n_shingles)
    ]
    return np.concatenate([hashes[:0], *hash_sets]), lengths_to_offsets(
        [len(s) for s in hash_sets]
    )


def _word_hashes(texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = unpack_strings(texts)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    after_delimiter = np.append(True, ~in_word)
    after_delimiter[offsets] = True
    starts_word = in_word & after_delimiter[:-1]
    word_bytes = np.frombuffer(data[in_word].tobytes().lower(), np.uint8)
    words = pack_strings(
        word_bytes, np.flatnonzero(np.append(starts_word[in_word], True))
    ).dictionary_encode()
    distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    n_words = np.diff(np.searchsorted(np.flatnonzero(starts_word), offsets))
    return hashes[words.indices.to_numpy()], n_words


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _compute_grades_by_bucket(
    texts: DataFrame, width: int, n_buckets: int
) -> DataFrame:
    """Return each bucket's responses. Sorted by sender, their grades align with its distinct hashes."""
    # Each relay handles ``fanout`` buckets and one of ``fanout`` hash ranges, so it is bucket-sized.
    fanout = math.isqrt(n_buckets) + 1

    def build_reducer_requests(key: tuple, rows: pa.Table) -> pa.Table:
        hashes_and_counts = np.unique(
            shingle_sets(rows["text"], width)[0], return_counts=True
        )
        return _build_requests(key, *hashes_and_counts, range(n_buckets), np.uint32)

    def build_relay_requests(key: tuple, rows: pa.Table) -> pa.Table:
        hashes_and_counts = np.unique(
            shingle_sets(rows["text"], width)[0], return_counts=True
        )
        first_relay = key[0].as_py() // fanout * fanout
        return _build_requests(
            key, *hashes_and_counts, range(first_relay, first_relay + fanout), np.uint64
        )

    def relay_requests(key: tuple, requests: pa.Table) -> pa.Table:
        hashes, totals, _ = _merge_requests(requests, np.uint64)
        return _build_requests(key, hashes, totals, range(n_buckets), np.uint32)

    def relay_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
        return _build_responses(
            requests, _concat_grades(responses)[_merge_requests(requests, np.uint64)[2]]
        )

    def compute_grades(requests: pa.Table) -> pa.Table:
        # Collisions between 32-bit hashes can only overestimate a shingle's frequency.
        _, totals, inverse = _merge_requests(requests, np.uint32)
        return _build_responses(
            requests, np.ceil(np.log2(totals)).astype(np.uint8)[inverse]
        )

    def shuffle(df: DataFrame) -> GroupedData:
        return group_by_task(df, n_buckets)

    if n_buckets <= MAX_DIRECT_COUNTERS:
        requests_df = shuffle(texts).applyInArrow(
            build_reducer_requests, REQUEST_SCHEMA
        )
        return shuffle(requests_df).applyInArrow(compute_grades, RESPONSE_SCHEMA)
    relays = shuffle(shuffle(texts).applyInArrow(build_relay_requests, REQUEST_SCHEMA))
    grades_df = shuffle(
        relays.applyInArrow(relay_requests, REQUEST_SCHEMA)
    ).applyInArrow(compute_grades, RESPONSE_SCHEMA)
    return relays.cogroup(shuffle(grades_df)).applyInArrow(
        relay_responses, RESPONSE_SCHEMA
    )


def _build_requests(
    sender: tuple,
    hashes: np.ndarray,
    counts: np.ndarray,
    task_ids: range,
    hash_dtype: type,
) -> pa.Table:
    """Partition sorted hashes and their counts into equal hash ranges, one request per target task."""
    range_ids, starts = np.unique(
        (hashes >> 32) * np.uint64(len(task_ids)) >> 32, return_index=True
    )
    offsets = np.append(starts, len(hashes))
    return pa.table(
        {
            TASK_ID: range_ids.astype(np.int32) + task_ids.start,
            "sender": pa.repeat(sender[0], len(range_ids)),
            "hashes": pack_strings(
                hashes.astype(hash_dtype), np.dtype(hash_dtype).itemsize * offsets
            ),
            "counts": pack_strings(
                np.minimum(counts, MAX_COUNT).astype(np.uint16), 2 * offsets
            ),
        }
    )


def _merge_requests(
    requests: pa.Table, hash_dtype: type
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct requested hashes, their total counts and the inverse indices."""
    hashes, inverse = np.unique(
        unpack_strings(requests["hashes"])[0].view(hash_dtype), return_inverse=True
    )
    return (
        hashes,
        np.bincount(inverse, unpack_strings(requests["counts"])[0].view(np.uint16)),
        inverse,
    )


def _build_responses(requests: pa.Table, grades: np.ndarray) -> pa.Table:
    offsets = unpack_strings(requests["counts"])[1] // 2
    return pa.table(
        {
            TASK_ID: requests["sender"],
            "sender": requests[TASK_ID],
            "grades": pack_strings(grades, offsets),
        }
    )


def _concat_grades(responses: pa.Table) -> np.ndarray:
    return np.frombuffer(
        b"".join(responses.sort_by("sender")["grades"].to_pylist()), np.uint8
    )
