"""Small synthetic corpora for tests."""

import random
import re
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gaugehouse.llm.texts import WORD_PATTERN
from gaugehouse.sources.tables import create_inline_table
from tests.support import data_folder

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Regression cases: text with no words, non-ASCII whitespace, control characters and four-byte UTF-8 characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Leading and TRAILING É  ",
    "no\u00a0break\u2003em\u0085next \u3000 wide\u00a0 \x1c sep\x00nul",
    "a\n\na\na \n \n \na\r\na",
    "📦 📦 📦 📦 科技 e\u0301",
    "12 345 !!! <|endoftext|> it's #1 & *",
]


def words_of(text: str | None, lower: bool = False) -> list[str]:
    """Split text into words, optionally lowercasing ASCII letters."""
    return re.findall(
        WORD_PATTERN, (text or "").encode().lower().decode() if lower else text or ""
    )


def prose(
    seed: object,
    words: int,
    syllables: Sequence[str] = "ta ne ri so ku ma le do vi pa ge fu".split(),
) -> str:
    """Generate sentences of synthetic words from randomly chosen syllables."""
    rng = random.Random(str(seed))
    tokens = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    ]
    return "\n".join(
        " ".join(tokens[start : start + 12]).capitalize() + "."
        for start in range(0, words, 12)
    )


def documents(
    spark: SparkSession, texts: Sequence[str | None], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of documents with sequential IDs starting at 0."""
    return create_inline_table(
        spark, list(enumerate(texts)), "doc_id long, text string"
    ).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add string columns whose names collide with those an operator uses."""
    return df.withColumns(
        {name: lit("extra") for name in [*column_names.split(), "a.b"]}
    )


def load_sample_table(name: str, scale: str = "sf0.01") -> pd.DataFrame:
    """Load a sample corpus table as a pandas DataFrame."""
    return pd.read_parquet(f"{data_folder(scale)}/{name}.parquet")
