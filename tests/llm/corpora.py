"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rowmill.sources.records import from_records

SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ner",
    "sto",
    "ul",
    "ven",
    "dra",
    "pi",
    "ose",
    "tan",
    "ré",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "two words",
    "Three Small WORDS",
    "  leading,  double and trailing  ",
    "it's we'll\n\n'd \n x\r\ny\tz",
    "no break  wide　  \nline  next\x85 unit\x1f sep\x00 nul",
    "ÀÉÎ straße İstanbul é ﬁn",
    "漢字のテキスト、空白なし。😀👩‍👩‍👧 𒀀",
    "12345 67.89 #*$%&|<> !!! ???",
    "before <|endoftext|> after <s> </s>",
    "same line\nsame line\n\n\nsame line \nsame line",
    "echo " * 300,
    "-" * 700,
)


def prose(seed: int, words: int = 80, syllables: tuple[str, ...] = SYLLABLES) -> str:
    """Generate deterministic sentences of synthetic words."""
    rng = random.Random(seed)
    return "".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3)))
        + rng.choices((" ", ", ", ". ", ".\n"), (20, 2, 2, 1))[0]
        for _ in range(words)
    ).strip()


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build edge-case and very long texts, with duplicate rows and null, repeated and extreme ids."""
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, prose(1, 30_000), *map(prose, range(2, 20))])
    )
    boundary_rows = [(-(2**63), prose(20)), (2**63 - 1, prose(21))]
    return [
        *rows,
        *boundary_rows,
        rows[-1],
        rows[-1],
        (5, prose(22)),
        (None, prose(23)),
        (None, None),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return from_records(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output or intermediate columns."""
    return df.withColumns({name: lit("in the way") for name in column_names.split()})


def labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return from_records(spark, rows, "doc_id bigint, label int")


def make_corrupted_text(seed: int) -> str:
    """Generate text that is deliberately corrupted in one of three ways."""
    words = prose(seed, 40 + seed % 90).split()
    variants = (
        "### ".join(words),
        "!! ".join(words).upper(),
        " ".join(f"{w} {w} {w}" for w in words),
    )
    return variants[seed % 3]


def make_mixed_corpus(size: int) -> list[tuple[int, str, int]]:
    """Build (id, text, quality label) rows, of which 80% are high quality."""
    return [
        (n, prose(n, 20 + n % 200), 1) if n % 5 else (n, make_corrupted_text(n), 0)
        for n in range(size)
    ]
