"""Column functions to sketch, hash and compare texts as sets of word shingles."""

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, floor

from holdback.llm.batches import (
    to_list_array,
    tokenize_lowercase,
    hash_sequences,
    to_struct_array,
    make_text_udf,
    iter_utf8_bytes,
    hash_words,
)
from holdback.llm.superminhash import compute_signatures


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling, Jaccard threshold and LSH banding settings for near-duplicate detection.

    Two texts are similar if their sets of ``words``-word shingles have a Jaccard similarity of at
    least ``percent`` percent. Texts are split on ASCII whitespace and only A-Z is lowercased. A
    text with fewer than ``words`` words is a single shingle. With the default bands, the LSH false
    negative rate is about one in four million at the threshold, and far lower above it.
    """

    words: int = 5
    percent: int = 75
    bands: int = 40
    band_length: int = 4

    def __post_init__(self) -> None:
        if (
            min(self.words, self.bands, self.band_length) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                "percent must be from 1 to 100, and the other numbers at least 1"
            )

    def sketch(self, text: Column | str) -> Column:
        """Return a struct of the shingle set ``size`` and the hashes of the signature ``bands``."""

        def sketch_batch(texts: list[bytes]) -> pa.Array:
            shingle_sets = [self._hashes(text) for text in texts]
            signatures = compute_signatures(shingle_sets, self.bands * self.band_length)
            band_hashes = hash_sequences(signatures.reshape(-1, self.band_length)).view(
                np.int64
            )
            return to_struct_array(
                size=np.array([len(hashes) for hashes in shingle_sets], np.int64),
                bands=to_list_array(band_hashes, [self.bands] * len(shingle_sets)),
            )

        return make_text_udf(sketch_batch, "size bigint, bands array<bigint>")(text)

    def shingles(self, text: Column | str) -> Column:
        """Return the distinct 64-bit hashes of a text's shingles."""

        def shingle_batch(texts: list[bytes]) -> pa.Array:
            shingle_sets = [self._hashes(text) for text in texts]
            return to_list_array(
                np.concatenate(shingle_sets).view(np.int64),
                [len(hashes) for hashes in shingle_sets],
            )

        return make_text_udf(shingle_batch, "array<bigint>")(text)

    def holds(self, left: Column | str, right: Column | str) -> Column:
        """Check whether two texts meet the Jaccard threshold, using exact unhashed shingle sets."""

        @arrow_udf("boolean")
        def is_similar(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
            # A small cache helps because pairs that share a text tend to be adjacent.
            get_shingles = lru_cache(maxsize=4)(self._exact_set)
            results = []
            for a, b in zip(
                map(get_shingles, iter_utf8_bytes(left_texts)),
                map(get_shingles, iter_utf8_bytes(right_texts)),
            ):
                overlap = len(a & b)
                results.append(
                    0 < self.percent * (len(a) + len(b) - overlap) <= 100 * overlap
                )
            return pa.array(results, pa.bool_())

        return is_similar(left, right)

    def largest_partner(self, size: Column, overlap: Column) -> Column:
        """Return the maximum size of a set similar to one of ``size``, given their ``overlap``."""
        return floor(overlap * (100 + self.percent) / self.percent) - size

    def _hashes(self, text: bytes) -> np.ndarray:
        word_hashes = hash_words(text)
        if not len(word_hashes):
            return word_hashes
        hashes = np.sort(
            hash_sequences(
                sliding_window_view(word_hashes, min(self.words, len(word_hashes)))
            )
        )
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    def _exact_set(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = tokenize_lowercase(text)
        return set(
            zip(*(words[start:] for start in range(min(self.words, len(words)))))
        )
