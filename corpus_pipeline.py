"""Five-stage pipeline that turns raw documents into packed training sequences, checkpointing each stage.

Every stage takes a SparkSession, the previous stage's output and the input table directory. All but the last return
the ``documents`` columns and drop any others. Empty input produces empty output, and texts are never truncated.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalign import build_session
from fiscalign.llm.decontamination import drop_contaminated, drop_residual_leaks
from fiscalign.llm.language import drop_unidentified, fit_language_model
from fiscalign.llm.near_duplicates import drop_near_duplicates
from fiscalign.llm.packing import pack_documents, explode_pieces
from fiscalign.llm.queries import (
    END_OF_DOCUMENT_ID,
    PACKING_TOKENIZER,
    PASSAGE_DEDUP_OPTIONS,
    read_table,
)
from fiscalign.llm.repeats import remove_duplicate_units
from fiscalign.sources.files import SharedPath
from fiscalign.sources.scratch import unique_scratch_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 * 2**20


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters or matches none of the corpus languages.

    ``lang`` is used as the training label and is not modified. Unlabeled rows are classified by text like any other.
    """
    docs = _prepare_stage_input(docs)
    return drop_unidentified(docs, fit_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical rows and identical or near-duplicate texts, keeping the smallest id in each group.

    Rows with a null id or no words are always kept.
    """
    return drop_near_duplicates(_prepare_stage_input(docs))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines of 32+ characters and passages of 100+ characters, keeping the first occurrence.

    Modified documents get a recomputed ``n_chars`` and are dropped only if they end up blank. Null and empty texts
    pass through unchanged.
    """
    deduped_df = remove_duplicate_units(
        _prepare_stage_input(docs), **PASSAGE_DEDUP_OPTIONS
    )
    is_changed = F.size("removed") > 0
    recounted_df = deduped_df.withColumn(
        "n_chars", F.when(is_changed, F.length("text")).otherwise(F.col("n_chars"))
    )
    return recounted_df.where(~is_changed | F.col("text").rlike(r"\S")).select(COLUMNS)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram, or an entire shorter item, from ``benchmark``. Null texts are kept.

    Documents that matched before passage deduplication are also dropped, unless it removed all the matching words.
    """
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    original_df = read_table(spark, sf_dir, "documents")
    return drop_residual_leaks(
        drop_contaminated(_prepare_stage_input(docs), benchmark_df),
        original_df,
        benchmark_df,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and return their pieces packed into 4096-token sequences. Null text is treated as empty."""
    return explode_pieces(
        pack_documents(
            _prepare_stage_input(docs), PACKING_TOKENIZER, END_OF_DOCUMENT_ID
        )
    )


def _prepare_stage_input(docs: DataFrame) -> DataFrame:
    """Select the pipeline columns and, unless already configured, cap the Arrow batch size to save executor memory."""
    if docs.sparkSession.conf.get(BATCH_SETTING, None) is None:
        docs.sparkSession.conf.set(BATCH_SETTING, BATCH_BYTES)
    return docs.select(COLUMNS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_lines", cut_repeated_lines),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the final result.

    Each stage is checkpointed as ``<stage>.parquet`` in ``output``, or in a new scratch directory. Rerunning with
    the same ``output`` resumes after the last completed stage.
    """
    output_dir = SharedPath(spark, output) if output else unique_scratch_path(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        checkpoint_path = output_dir / f"{name}.parquet"
        if not checkpoint_path.exists():
            temp_path = checkpoint_path.draft()
            stage(spark, docs, sf_dir).write.parquet(str(temp_path))
            temp_path.rename(checkpoint_path)
        docs = spark.read.parquet(str(checkpoint_path))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data",
        required=True,
        metavar="FOLDER",
        help="holds documents and benchmark as Parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        metavar="FOLDER",
        help="where each stage's result is stored",
    )
    options = parser.parse_args()
    run(build_session(), options.data, options.output)
