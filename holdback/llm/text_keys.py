"""Helpers for joining per-text results back to their source documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, sha2, unhex

from holdback.llm.columns import text_or_empty
from holdback.operators.sizing import reads_little
from holdback.operators.skew import join_skewed


def text_digest() -> Column:
    """Return the binary SHA-256 digest of ``text``, treating null as an empty string."""
    return unhex(sha2(text_or_empty("text"), 256))


def join_to_corpus(
    docs: DataFrame, lookup_df: DataFrame, join_key: str, how: str
) -> DataFrame:
    """Join ``lookup_df`` to ``docs``, broadcasting it when small to avoid shuffling the texts."""
    if reads_little(lookup_df):
        return docs.join(broadcast(lookup_df), join_key, how)
    return join_skewed(docs, lookup_df, [join_key], how)
