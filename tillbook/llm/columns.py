"""Column expressions and join helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    expr,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MAX_BROADCAST_BYTES = 64 << 20
_BYTES_PER_ROW = 64


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a higher-order function."""
    return transform(array(value), lambda bound: body(bound))[0]


def positions(count: Column, step: int = 1) -> Column:
    """Return ``range(0, count, step)`` as an array column, which is empty unless ``count`` is positive."""
    return when(count > 0, sequence(lit(0), count - 1, lit(step))).otherwise(
        array().cast("array<int>")
    )


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def extract_terms(text: Column) -> Column:
    """Extract lowercase alphanumeric tokens, for matching that ignores case, punctuation and whitespace."""
    return regexp_extract_all(lower(text), lit(r"[a-z0-9\p{L}\p{M}\p{N}]+"), 0)


def window_hashes(words: Column, width: int) -> Column:
    """Return the 64-bit hash of each sliding window of ``width`` words, in order."""

    def hash_windows(bound_words: Column) -> Column:
        starts = positions(size(bound_words) - width + 1)
        return transform(
            starts,
            lambda start: xxhash64(
                *(bound_words[start + offset] for offset in range(width))
            ),
        )

    return let(words, hash_windows)


def broadcast_if_small(df: DataFrame, payload_bytes_sql: str = "0") -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame that measures at most 64 MiB; otherwise let Spark decide.

    Intended for joins with the corpus, where broadcasting avoids shuffling all the text and so justifies exceeding
    the session's usual broadcast threshold. ``payload_bytes_sql`` is a SQL expression for the bytes each row holds
    in addition to a few numeric columns.
    """
    (size_bytes,) = df.agg(
        expr(f"zeroifnull(sum({_BYTES_PER_ROW}L + zeroifnull({payload_bytes_sql})))")
    ).first()
    return broadcast(df) if size_bytes <= _MAX_BROADCAST_BYTES else df


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``join_keys`` using null-safe equality, keeping only the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in join_keys}
    right_df = right_df.withColumnsRenamed(right_aliases)
    joined_df = left_df.join(
        right_df,
        [
            left_df[key].eqNullSafe(right_df[alias])
            for key, alias in right_aliases.items()
        ],
        how,
    )
    return (
        joined_df
        if how in ("left_semi", "left_anti")
        else joined_df.drop(*(right_df[alias] for alias in right_aliases.values()))
    )
