"""Builders for small, fully synthetic test corpora."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = "score row key label body line lines block fingerprint first doc_order topic".split()

SYLLABLES = {
    "north": ["sk", "or", "fj", "ull", "øy", "ter", "vik", "en"],
    "south": ["ma", "lo", "ción", "ra", "que", "ña", "do", "si"],
    "east": ["жи", "ло", "ст", "ра", "ви", "на", "ко", "ть"],
}


def prose(seed: int, words: int, lang: str = "north") -> str:
    """Generate random words in a synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)
    )


def make_edge_case_texts() -> list[tuple[int | None, str | None]]:
    """Return rows covering null ids and texts, empty and very long texts, duplicates, and one id with two texts."""
    duplicate_text = prose(1, 60)
    return [
        (900, None),
        (901, ""),
        (902, " \t\n"),
        (903, prose(2, 60_000)),
        (904, duplicate_text),
        (904, duplicate_text),
        (905, prose(3, 40)),
        (905, prose(4, 40, "east")),
        (None, duplicate_text),
        (None, None),
        (-(2**63), "🙂 12 34"),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], clashing: bool = False
) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) or (doc_id, text, lang, source) tuples.

    Set `clashing` to also include `CONFLICTING_COLUMNS`.
    """
    padded_rows = [
        (*(*row, None, None)[:4], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    docs = spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(DOCUMENTS.names, row)) for row in padded_rows], DOCUMENTS
        )
    )
    return docs.selectExpr(
        "*", *(f"'mine' AS {name}" for name in CONFLICTING_COLUMNS if clashing)
    )
