"""Utilities for processing texts in size-bounded Arrow batches and splitting them into word arrays.

A word is a maximal run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from panelcast.llm.arrays import (
    lengths_to_offsets,
    to_binary_array,
    flatten_string_bytes,
    hash_columns,
    find_run_starts,
    offsets_to_segment_ids,
)
from panelcast.runtime import broadcast_if_small, checkpoint_dataframe, ship_package

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BATCH_BYTES = 4 * 2**20
SMALL_BATCH_BYTES = 2**20
"""For operations that do not benefit from large batches. Their intermediate arrays are 30 times the text size."""

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]
Columns = Mapping[str, np.ndarray | pa.Array | list]
"""Output of a batch function, as a mapping from column name to values."""


def text_or_empty(col_name: str) -> Column:
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def select_id_and_text(
    docs: DataFrame, id_col: str, text_col: str, *extra_cols: Column
) -> DataFrame:
    """Select ``doc_id``, a non-null ``text`` and ``extra_cols``. Other columns are dropped to avoid name collisions."""
    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        text_or_empty(text_col).alias("text"),
        *extra_cols,
    )


def deduplicate_labels(labels: DataFrame, id_col: str, label_col: str) -> DataFrame:
    """Return the minimum ``label`` for each ``doc_id``, ignoring values other than 0 and 1."""
    df = labels.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.col(label_col).try_cast("int").alias("label"),
    )
    return (
        df.dropna()
        .where(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
    )


def select_documents(
    docs: DataFrame, selection: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Semi-join ``docs`` to the ``doc_id`` values in ``selection``, keeping all columns of ``docs``."""
    ids = broadcast_if_small(
        checkpoint_dataframe(selection.select(F.col("doc_id").alias("chosen_id")))
    )
    return docs.join(ids, docs[id_col] == ids["chosen_id"], "left_semi")


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def slice_by_bytes(texts: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of ``texts``, each smaller than ``max_bytes`` excluding its last text."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    return (
        slice(start, stop)
        for start, stop in pairwise([*find_run_starts(starts // max_bytes), len(texts)])
    )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` with low memory usage: use small batches and release unused memory after each task.

    Spark's default batches are far too large for text, so this lowers the limit unless the session already sets one.
    """
    spark = df.sparkSession
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    max_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to batches of rows containing about ``max_bytes`` of ``text`` each."""
    output_schema = arrow_schema(schema)

    def process_partition(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], max_bytes):
                yield pa.record_batch(func(batch[row_slice]), schema=output_schema)

    return map_batches(df, process_partition, schema)


class WordBatch:
    """The words in a batch of texts, indexed consecutively across the batch.

    ``starts`` and ``ends`` are byte offsets into ``data``, the concatenated texts. Text ``i`` spans word indices
    ``bounds[i]`` to ``bounds[i + 1]`` (exclusive), and ``byte_bounds`` gives its byte range in the same way.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.byte_bounds = flatten_string_bytes(texts)
        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[self.byte_bounds] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)

    @cached_property
    def text_numbers(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return offsets_to_segment_ids(self.bounds)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        words_and_separators = to_binary_array(self.data, offsets)
        return words_and_separators.take(
            np.arange(0, len(words_and_separators), 2)
        ).dictionary_encode()

    @property
    def vocabulary(self) -> pa.Array:
        """The distinct words, as bytes."""
        return self._encoded.dictionary

    @property
    def codes(self) -> np.ndarray:
        """The index of each word in ``vocabulary``."""
        return self._encoded.indices.to_numpy()

    @cached_property
    def vocabulary_hashes(self) -> np.ndarray:
        return np.fromiter(
            map(xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)),
            np.uint64,
        )

    def window_hashes(self, width: int) -> np.ndarray:
        """Hash the ``width``-word window starting at each word. Callers must skip windows that cross a text's end."""
        hashes = np.append(
            self.vocabulary_hashes[self.codes], np.zeros(width, np.uint64)
        )
        return hash_columns(
            hashes[shift : shift + len(self.starts)] for shift in range(width)
        )
