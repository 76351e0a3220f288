"""Small test corpora and helpers. All texts in this module are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from walletscore.sources.tables import create_small_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r\x0b\x0c ",
    "one",
    "Two  words",
    "  padded on both sides \n",
    "1234 5678 !?",
    "line\nline\n\n \n \nline\r\nline",
    "no break space and\x1fseparators\x85here",
    "ÉCOLE école İstanbul ΟΔΟΣ straße ́x",
    "日本語のテキスト、句読点。한국어 🙂👩‍🔬 \U0010ffff",
    "null\x00byte � ▁marked▁▁ <s> </s> <unk> <0x41>",
    "<|endoftext|> <|ENDOFTEXT|> x<|startoftext|>y it's IT'S we'll 'tis a.b,c... what?! (yes)",
    "#*$%&|<> " * 30,
    "a" * 700 + " " * 53 + "=" * 131 + "\r\r\r" + "ab" * 90,
    "again " * 200,
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate lines of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ne",
        "tu",
        "ra",
        "sho",
        "vin",
        "del",
        "é",
        "qu",
        "ap",
        "ix",
        "zor",
        "be",
    ]
    words = (
        "".join(rng.choices(syllables, k=rng.choice([1, 2, 2, 3, 3, 4])))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ".\n"], [20, 2, 1])[0] for word in words
    ).strip()


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_sample_texts() -> list[str | None]:
    """Return the edge-case texts plus typical texts, an exact duplicate and one very long text."""
    return [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 3 + 37 * seed) for seed in range(25)),
        generate_text(3, 114),
        generate_text(99, 60_000),
    ]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return create_documents_df(spark, enumerate(texts))


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_small_dataframe(spark, rows, "doc_id long, text string").repartition(
        3
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add dummy columns with the given names, plus one whose name requires quoting."""
    return df.withColumns({name: lit("extra") for name in (*names, "odd.name")})


def load_documents(data_dir: str) -> list[dict]:
    return (
        pq.read_table(Path(data_dir, "documents.parquet")).sort_by("doc_id").to_pylist()
    )


def count_shuffles(df: DataFrame) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange")
