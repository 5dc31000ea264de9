"""Queries that run each operator with its production parameters on one input folder and return a compact result.

The folder contains the ``documents``, ``pages``, ``conversations``, ``benchmark``, ``labels`` and ``embeddings`` tables
as ``<name>.parquet``. Queries that can be expressed in SQL have a reference file of the same name in ``sql/``.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalign.llm.alignment import summarize_alignments
from fiscalign.llm.chat import format_conversations
from fiscalign.llm.chat_audit import summarize_examples
from fiscalign.llm.decontamination import count_covered_words, trace_leaks
from fiscalign.llm.infilling import fill_in_middle, restore_texts
from fiscalign.llm.language import fit_language_model, identify_languages
from fiscalign.llm.near_duplicates import find_similar_groups
from fiscalign.llm.packing import pack_documents, explode_pieces
from fiscalign.llm.quality import fit_quality_model, score_quality
from fiscalign.llm.repeats import remove_duplicate_units
from fiscalign.llm.search import top_inner_products
from fiscalign.llm.token_counts import count_tokens
from fiscalign.llm.toxicity import fit_toxicity_model, score_toxicity
from fiscalign.llm.warc import read_archives, write_archives
from fiscalign.operators.joins import broadcast_if_small, join_lookup
from fiscalign.sources.scratch import unique_scratch_path

CHAT_TOKENIZER = "byte_bpe_50k.tiktoken"
PACKING_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 2
# Remove duplicate lines, and duplicate passages at any position, but preserve short boilerplate phrases within a line.
PASSAGE_DEDUP_OPTIONS = {"min_run_chars": 100}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def get_reference_sql(query: Callable) -> str:
    """Return the DuckDB reference SQL for one of the queries below."""
    return (files(__package__) / "sql" / f"{query.__name__}.sql").read_text(
        encoding="utf-8"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` quarter of the documents from training."""
    docs = read_table(spark, folder, "documents")
    held_out = _assign_fold(4) == 2
    predictions = identify_languages(docs, fit_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )


def archived_pages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives in ``output`` (default: a new scratch folder) and read back the record metadata."""
    output = output or str(unique_scratch_path(spark))
    write_archives(read_table(spark, folder, "pages"), output)
    records = read_archives(spark, output, with_payload=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model trained only on heuristics."""
    docs = read_table(spark, folder, "documents")
    return score_quality(docs, fit_quality_model(docs))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format each conversation and return counts and digests computed from the formatted output."""
    summaries = summarize_examples(
        format_conversations(turns, CHAT_TOKENIZER), CHAT_TOKENIZER
    )
    return summaries.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences and a checksum of its token ids."""
    pieces = explode_pieces(
        pack_documents(
            read_table(spark, folder, "documents"),
            PACKING_TOKENIZER,
            END_OF_DOCUMENT_ID,
        )
    )
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's overlap with the benchmark, with a count and digest of the matched items."""
    leaks = trace_leaks(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    items = leaks.items.select(
        "items_key",
        F.size("item_ids").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("digest"),
    )
    return join_lookup(leaks.documents, items, ["items_key"], "left").select(
        "doc_id",
        "n_words",
        count_covered_words(F.col("matches")).alias("n_hit"),
        F.coalesce("n_items", F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("items_sha256"),
        (F.size("matches") > 0).alias("contaminated"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines and passages that occur earlier in the corpus, and report the offsets of the removed spans.

    Spans long enough to be a duplicate passage are counted separately from shorter ones (single boilerplate lines).
    """
    cleaned = remove_duplicate_units(
        read_table(spark, folder, "documents").select("doc_id", "text"),
        **PASSAGE_DEDUP_OPTIONS,
    )
    spans = F.transform(
        "removed", lambda span: F.concat_ws("-", span["start"], span["end"])
    )
    n_passages = F.size(
        F.filter(
            "removed",
            lambda span: span["end"] - span["start"]
            >= PASSAGE_DEDUP_OPTIONS["min_run_chars"],
        )
    )
    return cleaned.select(
        "doc_id",
        "text",
        n_passages.cast("long").alias("removed_passages"),
        (F.size("removed") - n_passages).cast("long").alias("removed_short_lines"),
        F.expr(
            "aggregate(removed, 0L, (chars, cut) -> chars + cut.end - cut.start)"
        ).alias("removed_chars"),
        F.array_join(spans, ",").alias("removed_spans"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group (five-word shingles, Jaccard similarity of at least 0.8)."""
    return find_similar_groups(read_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, excluding the ``held_out`` fifth of the labels from training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = _assign_fold(5) == 0
    labels = (
        read_table(spark, folder, "labels").select("doc_id", "toxic").where(~held_out)
    )
    scores = score_toxicity(
        docs, fit_toxicity_model(docs.join(broadcast_if_small(labels), "doc_id"))
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "threshold", "flagged"
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every twentieth vector, after quantizing in steps of 1/64."""

    def quantize(x: Column) -> Column:
        # Spark's floor returns a 64-bit integer. Doubles that would overflow it are already whole numbers.
        return F.when(F.abs(64 * x) < 2**62, F.floor(64 * x)).otherwise(64 * x)

    quantized = F.transform(F.col("embedding").cast("array<double>"), quantize)
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", quantized.alias("embedding")
    )
    return top_inner_products(
        vectors.where("vec_id % 20 = 0"), vectors, k=20, whole_numbers=True
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the training sequence length."""
    return count_tokens(read_table(spark, folder, "documents"), PIECE_TOKENIZER)


def infilling_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fill-in-the-middle split and layout, with digests of the example and the restored text."""
    examples = fill_in_middle(read_table(spark, folder, "documents")).withColumnRenamed(
        "sha256", "output_sha256"
    )
    return (
        restore_texts(examples)
        .drop("text")
        .withColumnsRenamed({"n_units": "n", "sha256": "restored_sha256"})
    )


def tokenizer_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize how two tokenizers' tokens align in each document, and how common those alignments are."""
    return summarize_alignments(
        read_table(spark, folder, "documents"), BYTE_TOKENIZER, PIECE_TOKENIZER
    )


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
