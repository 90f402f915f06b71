"""Synthetic test corpora and reference implementations of shared operator logic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelcast.runtime import create_local_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "One",
    "one",
    "ÉTÉ à Paris",
    "été à paris",
    "no\u00a0break  and\u2003wide \u00a0 spaces\n\n\n",
    "emoji 🙂 and \x00 nul, it's 'quoted'.",
    "x" * 50_000,
]

_SYLLABLES = "ka lo mi nu pe ra si tu ve zo".split()
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").translate(_LOWER))


def prose(rng: random.Random, n_words: int, vocab_size: int = 2000) -> str:
    """Generate text from synthetic words with a Zipf-like frequency distribution."""
    ranks = (int(vocab_size ** rng.random()) for _ in range(n_words))
    return " ".join(
        "".join(_SYLLABLES[int(digit)] for digit in str(rank)) for rank in ranks
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = [f"new{rng.randrange(30)}"]
    return " ".join(words)


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    return create_local_dataframe(
        spark, [dict(zip(struct_type.names, row)) for row in rows], struct_type
    ).coalesce(3)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, enumerate(texts), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add dummy columns for the space-separated ``column_names`` to test collisions with an operator's columns."""
    return df.withColumns({name: F.lit("clash") for name in column_names.split()})


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
