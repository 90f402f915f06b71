"""Exact Jaccard similarity self-join on documents' word n-grams (shingles), using prefix trees.

1. Collapse documents with identical shingle sets into one node.
2. Prune nodes that have too many unshared shingles to match any other document.
3. Sort the remaining nodes' shingles in one global order, rarest first, so that similar sets must share a prefix
   element.
4. Index each set in one tree, keyed by one of its prefix elements, and probe the trees that contain a set with an
   overlapping prefix. Large trees are split into blocks.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from panelcast.llm.arrays import distinct, hash_columns, sum_by_key
from panelcast.llm.components import (
    LINK_STATS_SCHEMA,
    LinkAccumulator,
    group_exact_duplicates,
    with_components,
)
from panelcast.llm.parcels import (
    PAYLOAD_SCHEMA,
    estimate_bucket_count,
    assign_buckets,
    map_buckets,
    encode_payloads,
)
from panelcast.llm.set_trie import SetTrie, is_similar
from panelcast.llm.texts import (
    SMALL_BATCH_BYTES,
    Columns,
    WordBatch,
    arrow_schema,
    select_id_and_text,
    map_texts,
)
from panelcast.runtime import broadcast_if_small, checkpoint_dataframe

HASH_BITS = 57
"""Number of low bits of an ordered set element that hold the shingle hash. The high bits hold its log frequency."""

SET_OVERHEAD = 100
"""Fixed per-set cost, added to the element count when sizing blocks. Limits the number of small sets per block."""


def jaccard_join(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    n: int = 5,
    threshold: float = 0.75,
    block_elements: int = 1_000_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``n_links`` and ``kept`` for each document.

    Each document is ASCII-lowercased and converted to its set of ``n``-word shingles; a shorter text is a single
    shingle. Two documents are linked if their Jaccard similarity is at least ``threshold``. ``component_id`` is the
    smallest id in the connected component, and only that document is marked ``kept``. Shingles are compared by hash.
    ``block_elements`` bounds memory per task and never affects the result.

    Texts are never truncated. Null or blank texts have an empty set and no links. Rows with a null id are dropped,
    and duplicate ids are reduced to their largest set. Empty input returns an empty DataFrame.
    """
    if n < 1 or not 0 < threshold <= 1:
        raise ValueError("n must be positive, and the threshold above 0 and at most 1.")
    min_jaccard = Fraction(threshold).limit_denominator(10**6)
    texts = select_id_and_text(docs, id_col, text_col).where(
        F.col("doc_id").isNotNull()
    )
    documents = _fingerprint_documents(texts, n)
    dup_groups = group_exact_duplicates(documents, "doc_id")
    # Ignore n_private for duplicate ids, as the unshared shingles may come from another row with the same id.
    n_shared = F.col("n_shingles") - F.coalesce(
        F.when(F.col("n_rows") == 1, F.col("n_private")), F.lit(0)
    )
    candidates = checkpoint_dataframe(
        documents.join(
            dup_groups.select(F.col("node").alias("doc_id"), "copies"), "doc_id"
        )
        .join(_count_unshared_shingles(texts, n), "doc_id", "left")
        .where(is_similar(n_shared, F.col("n_shingles") + n_shared, min_jaccard))
        .select("doc_id", "fingerprint", "copies")
    )
    sets = _build_ordered_sets(
        texts.join(broadcast_if_small(candidates), "doc_id"), candidates, n, min_jaccard
    )
    link_stats = _probe_trees(
        sets, _assign_probes(sets, min_jaccard), min_jaccard, block_elements
    )
    result = with_components(documents, "doc_id", dup_groups, link_stats)
    return result.select("doc_id", "n_shingles", "component_id", "n_links", "kept")


def _build_shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    words = WordBatch(pc.ascii_lower(texts))
    window_hashes = words.window_hashes(n)

    def get_shingles(start: int, stop: int) -> np.ndarray:
        if stop - start >= n:
            return distinct(window_hashes[start : stop - n + 1])
        hash_bytes = words.vocabulary_hashes[words.codes[start:stop]].tobytes()
        return np.array(
            [xxh3_64_intdigest(hash_bytes)] if hash_bytes else [], np.uint64
        )

    return [
        get_shingles(start, stop) for start, stop in pairwise(words.bounds.tolist())
    ]


def _fingerprint(shingles: np.ndarray) -> bytes | None:
    return xxh3_128_digest(shingles.tobytes()) if len(shingles) else None


def _fingerprint_documents(texts: DataFrame, n: int) -> DataFrame:
    """Return the shingle set size, fingerprint and input row count for each ``doc_id``."""

    def fingerprint_batch(batch: pa.RecordBatch) -> Columns:
        sets = _build_shingle_sets(batch["text"], n)
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": [*map(len, sets)],
            "fingerprint": [*map(_fingerprint, sets)],
        }

    rows = map_texts(
        texts,
        fingerprint_batch,
        "doc_id long, n_shingles long, fingerprint binary",
        SMALL_BATCH_BYTES,
    )
    largest = F.max(F.struct("n_shingles", "fingerprint")).alias("largest")
    by_id = rows.groupBy("doc_id").agg(largest, F.count("*").alias("n_rows"))
    return checkpoint_dataframe(by_id.select("doc_id", "largest.*", "n_rows"))


def _count_unshared_shingles(texts: DataFrame, n: int) -> DataFrame:
    """Compute ``n_private``, a lower bound on the number of shingles unique to each document.

    Shingles are keyed by 32 bits within a bucket. A collision only makes a shingle look shared, so no link is missed.
    """
    n_buckets = estimate_bucket_count(texts)

    def emit_shingles(batch: pa.RecordBatch) -> Columns:
        sets = _build_shingle_sets(batch["text"], n)
        shingles = np.concatenate(sets)
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), list(map(len, sets)))
        indices, counts = sum_by_key(shingles)
        capped_counts = np.zeros(len(shingles), np.uint8)
        capped_counts[indices] = np.minimum(counts, 2)
        emit_idx = np.flatnonzero(capped_counts)
        return encode_payloads(
            assign_buckets(shingles[emit_idx], n_buckets),
            [
                shingles[emit_idx] & 0xFFFFFFFF,
                doc_ids[emit_idx],
                capped_counts[emit_idx],
            ],
        )

    def count_unshared(_: int, records: np.ndarray) -> Columns:
        keys, doc_ids, capped_counts = records
        indices, counts = sum_by_key(keys, capped_counts)
        doc_ids, n_unshared = np.unique(
            doc_ids[indices[counts == 1]], return_counts=True
        )
        return encode_payloads(
            assign_buckets(hash_columns([doc_ids]), n_buckets), [doc_ids, n_unshared]
        )

    def sum_by_doc(_: int, records: np.ndarray) -> Columns:
        indices, n_unshared = sum_by_key(*records)
        return {"doc_id": records[0][indices], "n_private": n_unshared}

    by_shingle = map_texts(texts, emit_shingles, PAYLOAD_SCHEMA, SMALL_BATCH_BYTES)
    by_doc = map_buckets(by_shingle, n_buckets, 3, count_unshared, PAYLOAD_SCHEMA)
    return map_buckets(by_doc, n_buckets, 2, sum_by_doc, "doc_id long, n_private long")


def _prefix_elements(min_jaccard: Fraction) -> Column:
    """Return the prefix that any similar set must intersect, as the suffix alone cannot reach the minimum overlap."""
    min_overlap = F.expr(
        f"(size * {min_jaccard.numerator} + {min_jaccard.denominator - 1}) div {min_jaccard.denominator}"
    )
    return F.slice(
        "elements",
        1,
        F.greatest(F.size("elements") - min_overlap + 1, F.lit(0)).cast("int"),
    )


def _build_ordered_sets(
    texts: DataFrame, nodes: DataFrame, n: int, min_jaccard: Fraction
) -> DataFrame:
    """Return each ``node`` with its ``copies``, ``size``, sorted shared ``elements`` and assigned ``tree``."""

    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        pairs = zip(
            _build_shingle_sets(batch["text"], n), batch["fingerprint"].to_pylist()
        )
        sets = [
            hashes.view(np.int64) if _fingerprint(hashes) == expected else None
            for hashes, expected in pairs
        ]
        return {
            "node": batch["doc_id"],
            "shingles": pa.array(sets, pa.list_(pa.int64())),
        }

    sets = map_texts(
        texts, shingle_batch, "node long, shingles array<long>", SMALL_BATCH_BYTES
    )
    with_size = sets.select(
        "node", F.size("shingles").cast("long").alias("size"), "shingles"
    )
    shingles = with_size.select("node", "size", F.explode("shingles").alias("shingle"))
    frequencies = checkpoint_dataframe(
        shingles.groupBy("shingle").count().where(F.col("count") > 1)
    )
    element = F.shiftleft(F.floor(F.log2("count")), HASH_BITS) + F.shiftrightunsigned(
        "shingle", 64 - HASH_BITS
    )
    ordered = (
        shingles.join(frequencies, "shingle")
        .groupBy("node")
        .agg(
            F.max("size").alias("size"),
            F.sort_array(F.collect_set(element)).alias("elements"),
        )
        .join(nodes.select(F.col("doc_id").alias("node"), "copies"), "node")
    )

    def pick_more_frequent(acc: Column, element: Column) -> Column:
        is_more_frequent = F.shiftright(element, HASH_BITS) > F.shiftright(
            acc, HASH_BITS
        )
        return F.when(is_more_frequent, element).otherwise(acc)

    # Near-duplicates usually share the first prefix element with the top log frequency, so they land in few trees.
    tree = F.aggregate(
        _prefix_elements(min_jaccard), F.lit(0).cast("long"), pick_more_frequent
    )
    return checkpoint_dataframe(
        ordered.where(F.size(_prefix_elements(min_jaccard)) > 0).withColumn(
            "tree", tree
        )
    )


def _set_weight() -> Column:
    return (F.size("elements") + SET_OVERHEAD).alias("weight")


def _assign_probes(sets: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Return each ``tree`` that a ``node`` must probe. Pairs in different trees are probed in one direction only."""
    prefixes = sets.select(
        "node",
        "tree",
        "size",
        _set_weight(),
        F.size("elements").cast("long").alias("length"),
        _prefix_elements(min_jaccard).alias("prefix"),
    )
    postings = prefixes.select(
        "*", F.posexplode("prefix").alias("place", "element")
    ).select(
        "node",
        "tree",
        "size",
        "weight",
        "element",
        (F.col("length") - F.col("place")).alias("remaining"),
    )
    inverted_index = checkpoint_dataframe(
        postings.groupBy("element", "tree").agg(
            F.min("size").alias("smallest"), F.max("remaining").alias("longest")
        )
    )
    can_match = is_similar(
        F.least("remaining", "longest"), F.col("size") + F.col("smallest"), min_jaccard
    )
    candidates = postings.withColumnRenamed("tree", "own_tree").join(
        inverted_index, "element"
    )
    return checkpoint_dataframe(
        candidates.where(can_match & (F.col("tree") <= F.col("own_tree")))
        .select("node", "tree", "weight")
        .distinct()
    )


def _probe_trees(
    sets: DataFrame, assignments: DataFrame, min_jaccard: Fraction, block_elements: int
) -> DataFrame:
    """Compute link statistics between every block of a tree's stored sets and every block of its probes."""

    def count_blocks(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("tree").agg(
            F.ceil(F.sum("weight") / block_elements).alias(output_col)
        )

    def salt_and_replicate(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return df.join(block_counts, "tree").select(
            "tree",
            "own_tree",
            "node",
            "copies",
            "size",
            "elements",
            F.lit(side == "stored").alias("is_stored"),
            F.pmod(F.xxhash64("node"), F.col(side)).alias(f"{side}_block"),
            F.explode(F.sequence(F.lit(0), F.col(other_side) - 1)).alias(
                f"{other_side}_block"
            ),
        )

    def unpack(table: pa.Table) -> tuple:
        elements = list(table["elements"].to_numpy())
        return (
            table["node"].to_numpy(),
            table["copies"].to_numpy(),
            elements,
            table["size"].to_numpy(),
        )

    def probe_block(table):
        probes = table.filter(pc.invert(table["is_stored"]))
        stored_nodes, stored_copies, *stored_sets = unpack(
            table.filter(table["is_stored"])
        )
        probe_nodes, probe_copies, *probe_sets = unpack(probes)
        is_cross_tree = probes["own_tree"].to_numpy() != probes["tree"].to_numpy()
        links = LinkAccumulator(stored_nodes, stored_copies, probe_nodes, probe_copies)
        for stored_idx, matches in (
            SetTrie(*stored_sets).similar(*probe_sets, min_jaccard)
            if len(stored_nodes)
            else ()
        ):
            matches = matches[
                is_cross_tree[matches]
                | (probe_nodes[matches] > stored_nodes[stored_idx])
            ]
            links.add(np.full(len(matches), stored_idx), matches)
        return pa.table(links.rows(), schema=output_schema)

    output_schema = arrow_schema(LINK_STATS_SCHEMA)
    stored_block_counts = count_blocks(sets.select("tree", _set_weight()), "stored")
    block_counts = checkpoint_dataframe(
        stored_block_counts.join(count_blocks(assignments, "probe"), "tree")
    )
    stored_df = salt_and_replicate(
        sets.withColumn("own_tree", F.col("tree")), "stored", "probe"
    )
    probe_df = salt_and_replicate(
        sets.withColumnRenamed("tree", "own_tree").join(assignments, "node"),
        "probe",
        "stored",
    )
    return (
        stored_df.unionByName(probe_df)
        .groupBy("tree", "stored_block", "probe_block")
        .applyInArrow(probe_block, LINK_STATS_SCHEMA)
    )
