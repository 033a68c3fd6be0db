"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections.abc import Iterable, Sequence
from functools import cache

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lesionlake.execution import create_local_dataframe
from lesionlake.llm.corpus import SCHEMAS
from tests.tables import assert_same_rows, collect_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One",
    "two  words\n",
    "\ufeffmark \U0001f600 face İstanbul Straße no\u00a0break \x00 nul \x1c sep",
    "漢字だけの文章",
    "same line\nsame line\n\n \n \nsame line\r\n",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "key",
        "KEY_",
        "row",
        "spans",
        "remedies",
        "severity",
        "words",
        "seed",
        "group",
        "node",
        "label",
        "draw",
    ),
    *(
        "fingerprint",
        "owner",
        "kept",
        "score",
        "message",
        "kind",
        "id",
        "_lookup_key",
        "a.b",
    ),
)


def make_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(make_word(rng.randrange(vocab_size)) for _ in range(n_words))


def make_word(word_id: int) -> str:
    return "".join(
        ("ko", "ri", "mu", "sa", "ni", "to", "lu", "pi", "vo", "zu")[int(digit)]
        for digit in str(word_id)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id BIGINT, text STRING",
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns whose names collide with internal ones."""
    extra_columns = [F.lit(name).alias(name) for name in CONFLICTING_COLUMNS]
    return (
        create_local_dataframe(spark, rows, schema)
        .repartition(3, "text")
        .select("*", *extra_columns)
    )


def write_tables(spark: SparkSession, data_dir, **tables: Iterable[Sequence]) -> str:
    """Write all corpus tables as Parquet and return the directory. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        create_local_dataframe(spark, tables.get(name, ()), schema).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def with_edge_case_rows(texts: Sequence[str]) -> list[tuple[int | None, str | None]]:
    """Assign IDs to the texts and EDGE_CASE_TEXTS, then append a duplicate row, a duplicate ID and two null IDs."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, "another text under the same id"),
        (None, texts[0]),
        (None, None),
    ]


def sorted_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def assert_columns_preserved(result: DataFrame, docs: DataFrame) -> None:
    assert result.columns == docs.columns
    assert (
        tuple(result.first()[name] for name in CONFLICTING_COLUMNS)
        == CONFLICTING_COLUMNS
    )


def assert_matches_text_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = pa.table(connection.sql(sql)).to_pylist()
    assert expected
    assert_same_rows(collect_rows(result), expected)


def assert_no_python_udfs(result: DataFrame, capsys) -> None:
    result.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


@cache
def tokenizer(name: str = "byte_bpe_50k.json") -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def token_ids(text: str | None, eos_id: int) -> list[int]:
    return [*tokenizer().encode(text or "", add_special_tokens=False).ids, eos_id]


def checksum(ids: Sequence[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))
