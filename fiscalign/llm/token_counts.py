"""Per-document token counts for budgets and length limits, without building token id lists or shuffling."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalign.llm.frames import make_text_udf
from fiscalign.llm.vocabularies import load_vocabulary


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 4096) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and an ``over_limit`` flag for each row.

    Counts match the tokenizer's own library, without BOS/EOS tokens, truncation or padding. Special token strings
    follow that library's default handling. Texts are counted in full, regardless of length.

    Null and empty texts have zero bytes and zero tokens. Duplicate rows and rows with a null id are preserved. An
    empty input gives an empty result. Other columns are ignored.
    """
    vocabulary = load_vocabulary(tokenizer_path)
    n_tokens = make_text_udf(lambda texts: pa.array(vocabulary.count(texts)), "long")(
        "text"
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    counts_df = docs.select(
        "doc_id", n_bytes.alias("n_bytes"), n_tokens.alias("n_tokens")
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > limit)
