"""A persistent token count cache keyed by content digest: each distinct text is encoded once per tokenizer version.

The cache is an append-only Parquet table under ``tokenizer=<version digest>/`` with columns ``digest, n_tokens``. It
stores no text. When every lookup is a cache hit, counting takes one scan and no text is shuffled or encoded. Each run
writes to its own directory, so concurrent runs cannot interfere with each other's uncommitted files.

Long texts are counted without truncation. Empty input produces empty output and leaves the cache unchanged. Columns
other than those specified are ignored.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    trim,
    unhex,
)

from veilframe.functions.quoting import column
from veilframe.llm.batches import to_valid_utf8
from veilframe.llm.tokenizer import Tokenizer, token_count
from veilframe.plans.joins import skew_aware_join
from veilframe.plans.workspace import materialize
from veilframe.sources.files import Files

_SCHEMA = "digest binary, n_tokens long"


class TokenCountCache:
    """Cached token counts for one tokenizer, stored under ``cache_dir``, which need not exist yet."""

    def __init__(self, spark: SparkSession, cache_dir: str, tokenizer: Tokenizer):
        self._spark, self._tokenizer = spark, tokenizer
        self._path = f"{cache_dir.rstrip('/')}/tokenizer={tokenizer.version()}"

    def stored(self) -> DataFrame:
        """Return cached ``digest, n_tokens`` rows, deduplicated because concurrent runs may write the same digest."""
        paths = (
            [self._path] if Files(self._spark, self._path).exists(self._path) else []
        )
        return (
            self._spark.read.schema(_SCHEMA)
            .parquet(*paths, recursiveFileLookup=True)
            .dropDuplicates(["digest"])
        )

    def find(self, digests: DataFrame) -> DataFrame:
        """Return ``digest, n_tokens`` for each distinct ``digest``, with a null count for cache misses.

        The cache is first filtered to these digests, so a small batch scans a large cache without shuffling it.
        """
        requested_df = digests.select("digest").distinct()
        return requested_df.join(
            self.stored().join(requested_df, "digest", "left_semi"), "digest", "left"
        )

    def count(
        self,
        documents: DataFrame,
        keep_cols: Sequence[str] = ("doc_id",),
        text: str = "text",
    ) -> DataFrame:
        """Return ``keep_cols``, ``n_bytes``, ``n_tokens`` and ``cached`` (true for a cache hit) for every row.

        Distinct texts missing from the cache are encoded in full, and their counts are appended before this method
        returns. Null is treated as an empty string, and duplicate rows are preserved.
        """
        content = self._normalized(column(text))
        n_bytes = coalesce(octet_length(column(text)), lit(0)).cast("long")
        keep_aliases = [f"kept_{i}" for i in range(len(keep_cols))]
        digests_df = documents.select(
            _digest(content), n_bytes, *map(column, keep_cols)
        ).toDF("digest", "n_bytes", *keep_aliases)
        digests_df = materialize(digests_df, "content-digests")
        lookup_df = materialize(self.find(digests_df), "known-counts")

        counts_df = lookup_df.filter("n_tokens IS NOT NULL").withColumn(
            "cached", lit(True)
        )
        misses_df = materialize(
            lookup_df.filter("n_tokens IS NULL").select("digest"), "cache-misses"
        )
        if not misses_df.isEmpty():
            new_counts_df = self._add(
                documents.select(content.alias("content")), misses_df
            )
            counts_df = counts_df.unionByName(
                new_counts_df.withColumn("cached", lit(False))
            )
        joined_df = skew_aware_join(
            digests_df, counts_df, ["digest"], spread_by=digests_df.columns[-1]
        )
        return joined_df.select(*keep_aliases, "n_bytes", "n_tokens", "cached").toDF(
            *keep_cols, "n_bytes", "n_tokens", "cached"
        )

    def _add(self, contents_df: DataFrame, misses_df: DataFrame) -> DataFrame:
        """Encode one text per missing digest and append the counts. Texts are deduplicated map-side before the shuffle."""
        distinct_df = contents_df.withColumn(
            "digest", _digest(col("content"))
        ).dropDuplicates(["digest"])
        n_tokens = token_count(self._spark, col("content"), self._tokenizer).alias(
            "n_tokens"
        )
        new_counts_df = materialize(
            distinct_df.join(misses_df, "digest", "left_semi").select(
                "digest", n_tokens
            ),
            "new-counts",
        )
        new_counts_df.hint("rebalance").write.parquet(
            f"{self._path}/run={uuid.uuid4().hex}"
        )
        return new_counts_df

    def _normalized(self, text: Column) -> Column:
        """Normalize text without changing its token count, collapsing whitespace if the tokenizer ignores it.

        Case and Unicode forms are preserved even if the tokenizer normalizes them, as it matches special tokens first.
        """
        if not self._tokenizer.ignores_spacing:
            return to_valid_utf8(text)
        return trim(regexp_replace(to_valid_utf8(text), r"\s(?:\s+|(?<! ))", " "))


def _digest(content: Column) -> Column:
    """Return the SHA-256 digest, made non-nullable so that a join does not recompute it to filter out nulls."""
    return coalesce(unhex(sha2(content, 256)), lit(b""))
