"""Helpers for building small test tables for the text operators. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from airledger.llm.queries import load_reference_sql
from tests.support import make_arrow_table

TABLE_SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "123 ?!",
    "x",
    "É é İ ß \U0001f600 你好  \x00",
    "a\r\nb\n\n",
    "<|endoftext|>",
]
# Column names that the operators also use internally.
CONFLICTING_COLUMNS = [
    "score",
    "ranges",
    "row",
    "kept",
    "start",
    "words",
    "count",
    "salt",
    "component_id",
    "a.b",
]


def make_random_text(
    seed: int, n_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    """Generate random words, so that texts with different seeds have no passage in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(n_words)
    )


def make_fuzz_texts(seed: int, count: int) -> list[str]:
    """Generate short random texts from characters and sequences that tokenizers treat specially."""
    fragments = [
        *"ab .,'\n\t\r1é你😀𝔘",
        *"\u00a0\u2003\u3000\u0085\u0301\ufffd\x00\x1c",
        " ",
        "   ",
        "'s",
        "the",
        "</s>",
    ]
    rng = random.Random(seed)
    return ["".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(count)]


def load_sample_texts(data_dir: str) -> dict[int, str | None]:
    arrow_table = pq.read_table(
        f"{data_dir}/documents.parquet", columns=["doc_id", "text"]
    )
    return dict(zip(*arrow_table.to_pydict().values(), strict=True))


def make_document_rows(
    texts: Iterable[str | None], langs: Sequence[str | None] = ()
) -> list[tuple]:
    return [
        (
            doc_id,
            text,
            langs[doc_id] if doc_id < len(langs) else None,
            None,
            text and len(text) or None,
        )
        for doc_id, text in enumerate(texts)
    ]


def table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, TABLE_SCHEMAS[name]))


def make_documents_df(
    spark: SparkSession, texts: Iterable[str | None], langs: Sequence[str | None] = ()
) -> DataFrame:
    """Build a documents DataFrame with IDs from 0 and extra columns that collide with the operators' internal ones."""
    arrow_table = make_arrow_table(
        make_document_rows(texts, langs), TABLE_SCHEMAS["documents"]
    )
    for name in CONFLICTING_COLUMNS:
        arrow_table = arrow_table.append_column(name, pa.repeat(name, len(arrow_table)))
    return spark.createDataFrame(arrow_table)


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, dict]:
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all text tables to `folder` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def run_reference_sql(query_name: str, data_dir: str) -> pa.Table:
    """Run a query's reference SQL in DuckDB and return the result."""
    with duckdb.connect(config={"threads": 2}) as conn:
        for view in TABLE_SCHEMAS:
            conn.execute(
                f"CREATE VIEW {view} AS FROM read_parquet('{data_dir}/{view}.parquet')"
            )
        return conn.sql(load_reference_sql(query_name)).to_arrow_table()
