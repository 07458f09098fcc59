"""Small test corpora. All text is synthetic."""

from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_arrow_table, make_df, rows_of

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SCHEMAS = {
    "documents": DOCUMENT_SCHEMA,
    "labels": "doc_id bigint, quality int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

BLANK_TEXTS = [None, "", " \t\r\n\n"]
EDGE_CASE_TEXTS = [
    *BLANK_TEXTS,
    "x",
    "\x00",
    "İß ǅ \U0001f600 漢字 é",
    "12 34\n\n56\r\n",
    "y" * 50_000,
]

# Column names that the operators use internally, plus two that need quoting.
CLASHING_NAMES = """
    block bucket copy count document draw holder index key node offset original record salt text_hash tokens a.b c`d
""".split()

_SYLLABLES = "an be co di en fa go hi ju ka lo mi no pa re si tu vo".split()


def prose(seed: int, n_words: int = 100, syllables: Sequence[str] = _SYLLABLES) -> str:
    """Generate text with about eight words per sentence and three sentences per line."""
    rng = Random(seed)
    words = []
    is_sentence_start = True
    for _ in range(n_words):
        word = "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        separator = rng.choices([" ", ", ", ". ", ".\n"], [20, 1, 2, 1])[0]
        words.append((word.capitalize() if is_sentence_start else word) + separator)
        is_sentence_start = separator.startswith(".")
    return "".join(words).rstrip(" ,.\n") + "."


def junk(seed: int, n_words: int = 100) -> str:
    """Generate low-quality text with excessive symbols, all caps, or a single repeated word."""
    text = prose(seed, n_words)
    return [
        text.replace(" ", "### "),
        text.upper().replace(" ", "!! "),
        " ".join(text.split()[:1] * n_words),
    ][seed % 3]


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at ``positions`` with placeholders."""
    return " ".join(
        f"edit{index}" if index in positions else word
        for index, word in enumerate(text.split())
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return make_df(
        spark,
        [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )


def with_clashing_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    return df.select(
        "*",
        *(lit(f"my {name}").alias(name) for name in (*CLASHING_NAMES, *extra_names)),
    )


def preserves_clashing_columns(rows: Iterable[dict]) -> bool:
    return all(row[name] == f"my {name}" for row in rows for name in CLASHING_NAMES)


def collect_sorted_by_id(df: DataFrame, id_col: str = "doc_id") -> list[dict]:
    """Collect rows sorted by ID, with nulls last."""
    return sorted(rows_of(df), key=lambda row: (row[id_col] is None, row[id_col] or 0))


def write_corpus(data_dir: Path, **rows_by_table: Iterable) -> str:
    """Write the corpus tables to ``data_dir`` and return its path. Unspecified tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
