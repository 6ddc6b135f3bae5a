"""Synthetic documents and shared helpers for the corpus operator tests."""

import os
import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from revloom.llm.tables import TABLE_SCHEMAS
from revloom.llm.tokens import DEFAULT_VOCABULARY
from tests.support import rows

# These must not appear in the query plan of an operator that uses only built-in functions.
PYTHON_PLAN_MARKERS = ("Python", "Pandas", "Arrow")

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi zé ñu".split()

# Column names that the operators use internally.
_CONFLICTING_COLUMN_NAMES = (
    "row key owner spans words lines data count size place rank run runs draw epoch seed budget "
    "features fingerprint vertex leader site host rule verdict part score kept _salt _slice"
).split()


def prose(n_words: int, seed: int) -> str:
    """Generate synthetic sentences, deterministic for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    separators = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1], k=n_words)
    return "".join(
        word + sep for word, sep in zip(words, separators, strict=True)
    ).strip()


def junk(n_words: int, seed: int) -> str:
    """Generate low-quality text by corrupting prose in one of four ways, chosen by the seed."""
    words = prose(n_words, seed).split()
    return [
        " ".join(f"{word}$$$" for word in words),
        " ".join(f"{word.upper()}!!" for word in words),
        " | ".join(words),
        " ".join(word for word in words[: n_words // 4] for _ in range(4)),
    ][seed % 4]


def create_arrow_table(records: Sequence[tuple], schema: str) -> pa.Table:
    """Create an Arrow table from tuples and a DDL schema string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        dict(zip(arrow_schema.names, record, strict=True)) for record in records
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def create_df(spark: SparkSession, records: Sequence[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with three partitions."""
    return spark.createDataFrame(create_arrow_table(records, schema)).repartition(3)


def create_documents_df(
    spark: SparkSession, texts: Sequence, ids: Sequence | None = None
) -> DataFrame:
    """Create a documents DataFrame with one language and source. IDs start at 0 by default."""
    pairs = enumerate(texts) if ids is None else zip(ids, texts, strict=True)
    records = [(doc_id, text, "en", "web", len(text or "")) for doc_id, text in pairs]
    return create_df(spark, records, TABLE_SCHEMAS["documents"])


def write_tables(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write all corpus tables as Parquet; omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table without Spark."""
    return rows(
        pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    )


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate normal rows, copies with each column null in turn, and a heavily duplicated row."""
    texts = [junk(60, i) if i % 5 == 4 else prose(30 + 7 * i, i) for i in range(80)]
    texts += ["", " \n\t", "one", f"{prose(40, 80)} ann@example.com", prose(4_000, 81)]
    langs = ["en", "en", "de"]
    hosts = ["a.example.org", "b.example.com", "example.net"]
    tables = {
        "documents": [
            (i, t, langs[i % 3], f"src{i % 4}", len(t)) for i, t in enumerate(texts)
        ],
        "labels": [(i, int(i % 5 != 4), int(i % 7 == 0)) for i in range(70)],
        "embeddings": [(i, [1.0, i // 3, i % 3 / 100], i % 2) for i in range(20)],
        "pages": [
            (i, f"https://{hosts[i % 3]}/{langs[i // 3 % 3]}/{i}", "")
            for i in range(30)
        ],
    }
    for records in tables.values():
        n_cols = len(records[0])
        records += [
            (*row[:i], None, *row[i + 1 :])
            for row in records[:3]
            for i in range(n_cols)
        ]
        records += [(None,) * n_cols, *[records[5]] * (len(records) // 2)]
    return tables


@cache
def tokenizer(name: str = DEFAULT_VOCABULARY) -> Tokenizer:
    """Load a public tokenizer directly, for use as a reference."""
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def encode_text(text: str | None, name: str = DEFAULT_VOCABULARY) -> list[int]:
    """Return the token IDs for the full text."""
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names and edge-case types that operators must tolerate."""
    extra_cols = {
        name: lit("mine")
        for name in _CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    }
    return df.withColumns(extra_cols | {"odd.name": create_map(lit("a"), lit(1))})


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def compute_component_ids(
    nodes: Iterable[int], edges: Sequence[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component."""
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def assert_contiguous_packing(packed_df: DataFrame, capacity: int) -> int:
    """Assert that chunks are contiguous and fit their sequence, and return the sequence count."""
    sequence_lengths = Counter()
    placements_df = packed_df.select("sequence_id", "offset", "length")
    for sequence_id, offset, length in sorted(rows(placements_df)):
        assert offset == sequence_lengths[sequence_id] <= capacity - length
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)
