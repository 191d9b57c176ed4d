"""Helpers for building small test corpora."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from doorstep.llm.queries import DOCUMENTS
from doorstep.sources.tables import create_small_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "12 + 34",
    "ÄÖ äö \U0001f69a\u00a0e\u0301",
    "nul\x00l \ufeff\x1cend\x0bword",
]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "id",
    "size",
    "total",
    "before",
    "version",
    "kind",
    "count",
    "value",
    "_salt",
    "a.b",
)


def random_text(
    rng: Random, words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate a text of `words` random words drawn from `alphabet`."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(words)
    )


def make_documents_df(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Create a single-source documents DataFrame, using `ids` or sequential IDs starting at 0."""
    rows = [(i if ids is None else ids[i], text, "web") for i, text in enumerate(texts)]
    return create_small_df(spark, rows, "doc_id bigint, text string, source string")


def with_conflicting_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Add `CONFLICTING_COLUMNS` and `extra_cols` as literal columns, each set to its own name."""
    return df.withColumns(
        {name: lit(name) for name in (*CONFLICTING_COLUMNS, *extra_cols)}
    )


def preserves_conflicting_columns(rows: Iterable[dict]) -> bool:
    """Return whether the `CONFLICTING_COLUMNS` added by `with_conflicting_columns` are unchanged."""
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def collect_records(df: DataFrame, *sort_cols: str) -> list[dict]:
    """Collect rows as dictionaries, optionally sorted by `sort_cols` (ascending, nulls last)."""
    table = df.toArrow()
    return (
        table.sort_by([(name, "ascending") for name in sort_cols])
        if sort_cols
        else table
    ).to_pylist()


def write_documents(
    data_dir: Path, rows: Sequence[tuple[str | None, str | None, str | None]]
) -> str:
    """Write (text, language, source) rows to documents.parquet with IDs from 0 and return the directory."""
    columns = [[row[i] for row in rows] for i in range(3)]
    lengths = [None if text is None else len(text) for text in columns[0]]
    arrays = [
        pa.array(range(len(rows)), pa.int64()),
        *(pa.array(column, pa.string()) for column in columns),
    ]
    table = pa.table([*arrays, pa.array(lengths, pa.int64())], list(DOCUMENTS.columns))
    pq.write_table(table, data_dir / "documents.parquet")
    return str(data_dir)


def write_texts(data_dir: Path, texts: Iterable[str | None]) -> str:
    """Write texts to documents.parquet with null language and source and return the directory."""
    return write_documents(data_dir, [(text, None, None) for text in texts])


def write_embeddings(
    data_dir: Path, vectors: dict[int, list[float | None] | None]
) -> str:
    """Write vectors keyed by ID to embeddings.parquet and return the directory."""
    ids = pa.array(vectors, pa.int64())
    values = pa.array(vectors.values(), pa.list_(pa.float32()))
    pq.write_table(
        pa.table({"vec_id": ids, "embedding": values}), data_dir / "embeddings.parquet"
    )
    return str(data_dir)


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component by merging sets."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
