"""Helpers for building small test corpora. All text is synthetic, including junk and edge cases."""

import os
import random
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscope.llm.bpe import Tokenizer
from riskscope.sources.local import local_frame

SYLLABLES = {
    "north": "sk ei ng ut hv or kk je".split(),
    "south": "la mo ri na ve so ci pé".split(),
    "east": "жи ка ло сть пр ов ен".split(),
    "west": "th wh ough ed ing ly an".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "ONE",
    "Été ÉTÉ été",
    "no\xa0break\u2003here \x00 \x1c\x85 \U0001f600",
    "12 34 !!",
    "x" * 70_000 + " y",
    "x" * 69_999 + "z y",
]

# The operators' internal and output column names, plus one name that needs quoting.
CONFLICTING_COLUMNS = "id text_hash row others score block batch route digest slot key bytes a.b`c".split()


def random_words(rng: random.Random, count: int, language: str = "west") -> list[str]:
    """Generate ``count`` random words in a synthetic language."""
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def mutate_words(rng: random.Random, words: list[str], num_edits: int) -> list[str]:
    """Return a copy of the words with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randint(0, 1)] = random_words(rng, rng.randint(0, 1))
    return words


def with_random_ids(texts: Iterable[str | None], seed: int = 0) -> list[tuple]:
    """Pair texts with unique, shuffled ids, including negative and very large values."""
    texts = list(texts)
    ids = [-(2**63), 2**62, *range(-3, 3 * len(texts), 3)][: len(texts)]
    random.Random(seed).shuffle(ids)
    return list(zip(ids, texts, strict=True))


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns with conflicting names, which an operator must preserve or overwrite."""
    names = [
        name
        for name in (*CONFLICTING_COLUMNS, *extra_columns)
        if name not in df.columns
    ]
    return df.select("*", *(F.lit("extra").alias(name) for name in names))


def text_frame(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows."""
    return local_frame(spark, rows, "doc_id long, text string")


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect all rows as a sorted list of tuples."""
    return sorted(map(tuple, (df.select(*columns) if columns else df).collect()))


@cache
def both_tokenizers(name: str) -> tuple[Tokenizer, tokenizers.Tokenizer]:
    """Load a vocabulary file with both this package and the reference ``tokenizers`` library."""
    path = Path(os.environ["TOKENIZER_DIR"]) / f"{name}.json"
    return Tokenizer(path), tokenizers.Tokenizer.from_file(str(path))
