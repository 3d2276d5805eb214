"""A small corpus of mostly edge-case rows, with test helpers. All text is synthetic."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from phreatic.llm.jobs import END_ID, TOKENIZER_FILE
from phreatic.llm.resources import resolve_tokenizer_path
from tests.support.tables import make_arrow_table, frame

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, toxic int, quality int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = "KEY repeated n_words Score count lane rank place shard draw toxic fingerprint original kept a.b".split()


def random_text(seed: int, n_words: int) -> str:
    """Generate random words. Texts with different seeds share no long word sequence."""
    rng = Random(seed)
    syllables = "ka lo mi ne ru sa té vo wi zu ber dan fol gru".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


SHARED_TEXT = random_text(100, 60)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (4, "one"),
    (-5, "Two WORDS"),
    (
        6,
        "ÉTÉ İstanbul ß 💧 a\xa0b \u2003c\x85 \x1c \x00 it's  x\n\n y.,!? 12,5 <|endoftext|> 你好。 end\n",
    ),
    (7, f"{random_text(7, 30)}\n{SHARED_TEXT}\t{random_text(8, 30)}"),
    (7, f"{random_text(7, 30)}\n{SHARED_TEXT}\t{random_text(8, 30)}"),
    (9, f"  {SHARED_TEXT.replace(' ', '  ')} {random_text(9, 5)}"),
    (9, random_text(10, 80)),
    (None, f"{SHARED_TEXT} {random_text(11, 40)}"),
    (None, None),
    (12, "again " * 300),
    (13, f"{random_text(13, 60_000)} {SHARED_TEXT}"),
    (14, "x" * 30_000),
    (2**62, f"{random_text(11, 900)} {'again ' * 14}"),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame of ids and texts, with a column for each name in ``CONFLICTING_COLUMNS``."""
    extra_columns = [F.lit(name).alias(name) for name in CONFLICTING_COLUMNS]
    return (
        frame(spark, "doc_id bigint, text string", rows)
        .select("*", *extra_columns)
        .repartition(3)
    )


def write_corpus(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write the corpus tables as Parquet and return the directory. Tables that are not given are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def normalized_words(text: str | None) -> list[str]:
    return re.findall("[0-9a-z\x80-\U0010ffff]+", ascii_lower(text))


def reference_encode(
    texts: Iterable[str | None], name: str = TOKENIZER_FILE
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [END_ID]
        for text in texts
    ]


def assert_same_rows(actual_df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring order but counting duplicates. Rows may contain arrays and structs."""

    def to_hashable(value: object) -> object:
        return (
            tuple(map(to_hashable, value))
            if isinstance(value, (list, tuple))
            else value
        )

    actual_counts = Counter(map(to_hashable, actual_df.collect()))
    expected_counts = Counter(map(to_hashable, expected))
    assert not (
        diff := [
            repr(row)[:200]
            for row in (actual_counts - expected_counts)
            + (expected_counts - actual_counts)
        ]
    ), diff[:6]
