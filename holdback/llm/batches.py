"""Helpers for running NumPy code over text columns in bounded-size chunks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from xxhash import xxh3_64_intdigest

_CHUNK_BYTES = 2**20
_CHUNK_ROWS = 512
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def make_text_udf(
    chunk_fn: Callable[[list[bytes]], pa.Array], result_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that calls ``chunk_fn`` on chunks of UTF-8 texts, with nulls as empty.

    Texts are never split: a chunk holds up to 1 MiB, or a single text if that is larger. Spark's
    much larger default batches would waste memory, so the session's Arrow batch size is set to a
    few chunks unless it is already configured.
    """
    conf = SparkSession.active().conf
    if conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        conf.set(_MAX_BATCH_BYTES_KEY, str(4 * _CHUNK_BYTES))

    @arrow_udf(result_type)
    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([chunk_fn(chunk) for chunk in _iter_chunks(texts)])

    return process_batch


def iter_utf8_bytes(texts: pa.Array) -> Iterator[bytes]:
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def _iter_chunks(texts: pa.Array) -> Iterator[list[bytes]]:
    chunk, chunk_bytes = [], 0
    for text in iter_utf8_bytes(texts):
        if chunk and (
            chunk_bytes + len(text) > _CHUNK_BYTES or len(chunk) == _CHUNK_ROWS
        ):
            yield chunk
            chunk, chunk_bytes = [], 0
        chunk.append(text)
        chunk_bytes += len(text)
    yield chunk


def tokenize_lowercase(text: bytes) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return text.lower().split()


def hash_words(text: bytes) -> np.ndarray:
    words = tokenize_lowercase(text)
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_sequences(sequences: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each integer sequence along the last axis."""
    hashes = np.zeros(sequences.shape[:-1], np.uint64)
    for position in range(sequences.shape[-1]):
        elements = sequences[..., position].astype(np.uint64, copy=False)
        hashes = hashes * 0x9E3779B97F4A7C15 + elements
    return splitmix64(hashes)


def to_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray | list[int]
) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
