"""Sequence packing: concatenate the tokens of all documents and split them into fixed-length training sequences.

The first pass tokenizes each input partition and records each document's offset within it. Prefix sums over the
per-partition token counts convert these to offsets in a global token stream, which the second pass splits. Tokens
are never shuffled, and only the final sequence needs padding.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.arrays import (
    lengths_to_offsets,
    to_binary_array,
    flatten_string_bytes,
    offsets_to_segment_ids,
)
from panelcast.llm.texts import (
    Batches,
    arrow_schema,
    select_id_and_text,
    map_batches,
    slice_by_bytes,
)
from panelcast.llm.tokenizing import make_encoder_factory
from panelcast.runtime import broadcast_if_small, checkpoint_dataframe

ENCODED_SCHEMA = "doc_id long, place long, doc_tokens long, ids binary"
PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
TOKEN_ID_DTYPE = np.dtype("<u4")


def pack_documents(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    sequence_length: int = 2048,
    end_id: int = 1,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece (the part of a document within one sequence).

    Each document is tokenized in full and terminated with ``end_id``, which is included in ``doc_tokens``. A piece
    holds ``length`` tokens from position ``start``, stored in ``ids`` as little-endian 32-bit integers, and begins
    at ``offset`` in sequence ``sequence_id``. Documents are packed in input partition and row order.

    Null or empty text produces only ``end_id``. Rows with null or duplicate ids are packed too, so a data mixture
    can include a document more than once. Empty input returns an empty DataFrame.
    """
    if sequence_length < 1:
        raise ValueError("A sequence must hold at least one token.")
    get_encoder = make_encoder_factory(tokenizer_path)
    storage_dtype = np.min_scalar_type(
        max(end_id, *get_encoder().tokenizer.get_vocab().values())
    )
    encoded_schema = arrow_schema(ENCODED_SCHEMA)
    pieces_schema = arrow_schema(PIECES_SCHEMA)

    def encode_partition(batches: Batches) -> Batches:
        token_offset = 0
        for batch in (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_bytes(batch["text"])
        ):
            ids, offsets = get_encoder().encode(batch["text"])
            ids = np.insert(ids.astype(storage_dtype), offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            columns = [
                batch["doc_id"],
                token_offset + offsets[:-1],
                np.diff(offsets),
                to_binary_array(ids, offsets),
            ]
            yield pa.record_batch(columns, schema=encoded_schema)
            token_offset += len(ids)

    def split_into_pieces(batches: Batches) -> Batches:
        for batch in (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_bytes(batch["ids"])
        ):
            doc_starts = batch["place"].to_numpy()
            doc_lengths = batch["doc_tokens"].to_numpy()
            first_seq = doc_starts // sequence_length
            last_seq = (doc_starts + doc_lengths - 1) // sequence_length
            piece_offsets = lengths_to_offsets(last_seq - first_seq + 1)
            doc_idx = offsets_to_segment_ids(piece_offsets)
            seq_ids = (
                first_seq[doc_idx] + np.arange(len(doc_idx)) - piece_offsets[doc_idx]
            )
            starts = np.maximum(doc_starts[doc_idx], seq_ids * sequence_length)
            lengths = (
                np.minimum(
                    (doc_starts + doc_lengths)[doc_idx], (seq_ids + 1) * sequence_length
                )
                - starts
            )
            ids = to_binary_array(
                flatten_string_bytes(batch["ids"])[0]
                .view(storage_dtype)
                .astype(TOKEN_ID_DTYPE),
                lengths_to_offsets(lengths),
            )
            columns = [
                starts - doc_starts[doc_idx],
                lengths,
                doc_lengths[doc_idx],
                seq_ids,
                starts % sequence_length,
                ids,
            ]
            yield pa.record_batch(
                [batch["doc_id"].take(doc_idx), *columns], schema=pieces_schema
            )

    # Checkpoint so that each document's partition assignment stays stable even if executors are lost.
    texts = select_id_and_text(docs, id_col, text_col)
    encoded = checkpoint_dataframe(
        map_batches(texts, encode_partition, ENCODED_SCHEMA).withColumn(
            "part", F.spark_partition_id()
        )
    )
    partition_totals = encoded.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    preceding_tokens = F.sum("total").over(Window.orderBy("part")) - F.col("total")
    partition_offsets = checkpoint_dataframe(
        partition_totals.select("part", preceding_tokens.alias("origin"))
    )
    with_global_offsets = encoded.join(
        broadcast_if_small(partition_offsets), "part"
    ).withColumn("place", F.col("origin") + F.col("place"))
    return map_batches(with_global_offsets, split_into_pieces, PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, *, sequence_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``n_tokens``, piece ``boundaries`` and the concatenated ``ids``.

    ``ids`` uses the same binary format as the pieces. Short sequences are padded with ``pad_id``, unless their
    length is a power of two.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "start", "length", "ids"))
    ).alias("parts")
    n_tokens = F.col("n_tokens")
    pad_length = (
        F.when(F.bit_count(n_tokens) == 1, 0)
        .otherwise(sequence_length - n_tokens)
        .cast("int")
    )
    padding = F.unhex(
        F.repeat(F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes().hex()), pad_length)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces, F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            "n_tokens",
            F.transform("parts", lambda piece: piece.dropFields("ids")).alias(
                "boundaries"
            ),
            F.concat(
                F.aggregate(
                    "parts", F.lit(b""), lambda acc, piece: F.concat(acc, piece["ids"])
                ),
                padding,
            ).alias("ids"),
        )
    )
