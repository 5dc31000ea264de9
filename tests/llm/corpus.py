"""Synthetic test data generators and sample table helpers."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalign.llm.queries import read_table
from tests.support import sample_folder

# Syllables for three synthetic test languages.
SYLLABLES = {
    "xa": "ka lo mi na su te ri ho".split(),
    "xb": "schw ung ber ach eit pf ö ül".split(),
    "xc": "eau oi qué ment ier è ça ou".split(),
}
# Column names that the operators use internally.
CLASHING_COLUMNS = "n key rank score digest measure cuts cut_id row by duplicate_id repeated_id leaked component_id".split()


def generate_text(seed: object, n_words: int = 60, language: str = "xa") -> str:
    """Generate deterministic sentences of synthetic words, about a third of which have one syllable."""
    rng = random.Random(f"{language} {seed}")
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.choice([1, 3, 4])))
        for _ in range(n_words)
    ]
    return " ".join(
        f"{' '.join(words[start : start + 10]).capitalize()}."
        for start in range(0, n_words, 10)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_fields_ddl: str = ""
) -> DataFrame:
    """Create a cached, three-partition DataFrame with ``doc_id``, ``text`` and any extra fields."""
    schema = "doc_id long, text string" + (
        f", {extra_fields_ddl}" if extra_fields_ddl else ""
    )
    return spark.createDataFrame(
        spark.sparkContext.parallelize(list(rows), 3), schema
    ).cache()


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CLASHING_COLUMNS})


def read_sample_table(spark: SparkSession, name: str) -> DataFrame:
    return read_table(spark, sample_folder(), name)


def write_tables(folder: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)
