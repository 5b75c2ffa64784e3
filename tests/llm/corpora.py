"""Helpers for building small test corpora. All texts and languages are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.samples import make_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "aa": "ka ki ko ma mi mo na ni no ta to sa".split(),
    "bb": "sch ber ung ein ach lich ver keit ü ö tz pf".split(),
    "cc": "eau que oi ou ment elle é è ç eux ier vi".split(),
    "dd": "жи ко да ны пре ство ли за ю ща".split(),
}

# The operators' intermediate and output column names, plus names that need quoting.
CONFLICTING_COLUMNS = (
    "id key node size set line lines site place label count fields findings finding_key filter_word filter_bits "
    "words seed bucket vector rank SCORE predicted rejected lang_pred n_grams removed_lines removed_words passages "
    "kept component_id contaminated leaks token_ids decoded turns chat held_out a.b"
).split()


def generate_text(rng: random.Random, num_words: int, language: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_unique_words(prefix: str, count: int, first: int = 0) -> str:
    """Return `count` distinct space-separated words with the given prefix, numbered from `first`."""
    return " ".join(f"{prefix}{number}" for number in range(first, first + count))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def texts(spark: SparkSession, rows: Iterable[str | None | Sequence]) -> DataFrame:
    """Build a (doc_id, text) DataFrame from tuples or plain texts, which use their zero-based index as doc_id."""
    pairs = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return make_df(spark, pairs, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("theirs") for name in CONFLICTING_COLUMNS})


def assert_columns_preserved(result_df: DataFrame, *output_columns: str) -> None:
    """Assert that column names are unique and, of the conflicting columns, only `output_columns` were overwritten."""
    names = [name.lower() for name in result_df.columns]
    assert len(names) == len(set(names))
    row = result_df.first().asDict()
    assert [
        name
        for name in CONFLICTING_COLUMNS
        if name.lower() not in output_columns and row[name] != "theirs"
    ] == []
    assert [name for name in output_columns if row[name] == "theirs"] == []


def stored_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def write_folder(data_dir: Path, **tables: DataFrame | pa.Table) -> str:
    data_dir.mkdir(exist_ok=True)
    for name, table in tables.items():
        pq.write_table(
            table.toArrow() if isinstance(table, DataFrame) else table,
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)
