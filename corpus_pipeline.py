"""Build training tokens from raw documents: quality filtering, deduplication, PII masking, mixing and tokenization.

Each stage takes the Spark session, the previous stage's output and the input table directory.
When run as a script, takes the input directory and a new output directory for the tokens.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from episift.llm.bpe import encode_texts
from episift.llm.jaccard_join import drop_near_duplicates
from episift.llm.mixing import mix_sources
from episift.llm.pii import RECOGNIZERS, mask_personal_data
from episift.llm.quality import drop_poor_documents
from episift.llm.queries import (
    MIN_QUALITY,
    SOURCE_MIX,
    load_bpe_vocabulary,
    train_quality_model,
    read_corpus_table,
)
from episift.llm.secret_scan import PATTERNS
from episift.settings import build_session
from episift.sources.folders import create_scratch_location, scratch_scope

PII_RECOGNIZERS = (*RECOGNIZERS, *(pattern.as_recognizer() for pattern in PATTERNS))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the ``labels`` table. Without labels, keep all rows.

    Null and empty texts are scored at the positive label rate, and duplicate rows are kept or dropped together.
    Long texts are not truncated. Other columns, including ``score``, are preserved. Empty input gives empty output.
    """
    return drop_poor_documents(docs, train_quality_model(docs, sf_dir), MIN_QUALITY)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per cluster of exact and near duplicates.

    Texts that are null or have no words never match another document. Long texts are not truncated.
    Other columns are preserved regardless of name. Empty input gives empty output.
    """
    return drop_near_duplicates(docs)


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets matching the predefined patterns with placeholders, and recompute ``n_chars``.

    All rows are kept, including duplicates, and null texts stay null. Long texts are not truncated.
    Other columns are preserved regardless of name. Empty input gives empty output.
    """
    return mask_personal_data(docs, recognizers=PII_RECOGNIZERS).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, emitting each up to three times with its original id.

    Texts that are null or have no words are dropped, a null source is treated as a separate source, and
    duplicate rows are sampled together. Long texts are not truncated. Other columns are preserved
    regardless of name. Empty input gives empty output.
    """
    return mix_sources(docs, SOURCE_MIX)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as ``token_ids`` and flag whether they decode back to the original text.

    Null texts are treated as empty, long texts are not truncated, and duplicate rows are kept. Only
    ``doc_id``, ``lang`` and ``source`` are passed through. Empty input gives empty output.
    """
    return encode_texts(docs, load_bpe_vocabulary(), round_trip=True).selectExpr(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        "bigint(size(token_ids)) AS n_tokens",
        "decoded = coalesce(text, '') AS decodes_exactly",
    )


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_copy),
    ("personal_data", mask),
    ("mixing", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet for the next."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        location = create_scratch_location(spark)
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(location)
        docs = spark.read.parquet(location)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the tokens")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.tables).write.parquet(options.output)
