"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

from tests.support import make_dataframe

Doc = tuple[int | None, str | None]

_SYLLABLES = (
    "an ble ción da eau fi gen ho ich jo ka lu mer no öl pa qui re sto ti".split()
)

# Names that the operators use for their intermediate and output columns.
_CLASHING_NAMES = (
    "key doc row spans edits letters words lines count shard slot kept score".split()
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words, with a few sentences per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    separators = (
        ".\n" if n % 40 == 39 else ". " if n % 10 == 9 else " " for n in range(n_words)
    )
    return (
        "".join(word + sep for word, sep in zip(words, separators)).rstrip(". \n") + "."
    )


def replace_words(text: str, seed: int, n_edits: int) -> str:
    """Return `text` with `n_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def numbered(texts: Iterable[str | None], first_id: int = 0) -> list[Doc]:
    return list(enumerate(texts, first_id))


def edge_case_docs() -> list[Doc]:
    """Return edge-case documents.

    Covers null, blank, short, multibyte and very long texts, duplicate rows, and null and
    duplicate IDs.
    """
    texts = [
        None,
        "",
        " \t\n\v\f\r",
        "One",
        "ONE",
        "Two words 😀 here\x00",
        "x" * 3_000,
        "la " * 900,
        generate_text(900, 30_000),
    ]
    duplicate_doc = (1_020, generate_text(901, 120))
    same_id_docs = [(1_021, generate_text(902, 90)), (1_021, generate_text(903, 90))]
    return [
        *numbered(texts, 1_000),
        duplicate_doc,
        duplicate_doc,
        *same_id_docs,
        (None, generate_text(904, 70)),
        (None, None),
    ]


def create_documents_df(spark: SparkSession, docs: Iterable[Doc]) -> DataFrame:
    """Create a multi-partition DataFrame of `docs`, with extra columns to test name collisions."""
    extra_cols = {name: lit(name) for name in _CLASHING_NAMES}
    return (
        make_dataframe(spark, docs, "doc_id long, text string")
        .repartition(3)
        .withColumns(extra_cols)
    )


def read_stored_rows(folder: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        Path(folder) / f"{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def read_documents(folder: str) -> list[Doc]:
    return read_stored_rows(folder, "documents", "doc_id", "text")


def write_documents_table(
    spark: SparkSession, docs: Iterable[Doc], folder: Path
) -> str:
    """Write `docs` as the `documents` table, with null language and source, and return `folder`."""
    null_string = lit(None).cast("string")
    metadata_cols = {
        "lang": null_string,
        "source": null_string,
        "n_chars": length("text").cast("long"),
    }
    create_documents_df(spark, docs).withColumns(metadata_cols).write.parquet(
        f"{folder}/documents.parquet"
    )
    return str(folder)
