"""Corpus reports. Each applies one operator to a full table in a data directory and summarizes the result."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from episift.functions.sql_text import format_literals
from episift.llm.bpe import Vocabulary, encode_texts
from episift.llm.chat_format import ChatTemplate, format_paths
from episift.llm.embedding_duplicates import find_embedding_duplicates
from episift.llm.jaccard_join import group_near_duplicates
from episift.llm.language_id import fit_language_model, identify_languages
from episift.llm.mixing import MixConfig, cycling_weights, plan_mix
from episift.llm.neighbours import build_index, search
from episift.llm.periodic_runs import RunRule, find_periodic_runs
from episift.llm.pii import find_personal_data
from episift.llm.quality import QualityModel, fit_quality, score_quality
from episift.llm.reply_trees import build_paths_from_turns
from episift.llm.secret_scan import PATTERNS, find_secrets, label_tokens, learn_formats
from episift.llm.url_filter import apply_url_rules
from episift.operators.skew import repartition_if_small

MIN_QUALITY = 0.3
SOURCE_MIX = MixConfig(cycling_weights(1, 2, 3))
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
_QUALITY_HOLDOUT_CONDITION = "crc32(binary(string(doc_id))) % 5 = 0"
_LANGUAGE_HOLDOUT_CONDITION = "crc32(binary(string(doc_id))) % 4 = 2"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_bpe_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the 50,257-token byte-level BPE vocabulary from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return Vocabulary.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def train_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train a quality model on the ``labels`` table, holding out 20% of it for evaluation."""
    return fit_quality(
        docs,
        read_corpus_table(docs.sparkSession, data_dir, "labels").where(
            f"NOT {_QUALITY_HOLDOUT_CONDITION}"
        ),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours in ``embeddings`` for each vector whose id is a multiple of 100."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return search(build_index(vectors), vectors.where("vec_id % 100 = 0"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with SHA-256 digests of its token ids and decoded text."""
    return encode_texts(
        _read_documents(spark, data_dir), load_bpe_vocabulary(), round_trip=True
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(cast(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and the matching rule for each URL in ``pages``."""
    rules = spark.sql(
        f"VALUES {', '.join(f'({format_literals(rule)})' for rule in URL_RULES)} AS rules(verdict, host, path)"
    )
    verdicts = apply_url_rules(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url"), rules
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets, detected by fixed patterns and by token formats learned from their matches.

    ``span_formats`` and ``span_bits`` list each span's most likely format and its margin, in the order of ``spans``.
    """
    docs = _read_documents(spark, data_dir)
    findings = find_secrets(docs, learn_formats(label_tokens(docs)))
    return findings.select(
        "doc_id",
        *_span_summary_columns([pattern.kind for pattern in PATTERNS]),
        F.expr("array_join(spans.format, ',', '') AS span_formats"),
        F.expr(
            "array_join(transform(spans.bits, bits -> string(round(bits, 1))), ',', '') AS span_bits"
        ),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, and whether its label was held out of training."""
    model = train_quality_model(
        read_corpus_table(spark, data_dir, "documents"), data_dir
    )
    scored = score_quality(_read_documents(spark, data_dir), model)
    return scored.selectExpr(
        "doc_id",
        f"{_QUALITY_HOLDOUT_CONDITION} AS held_out",
        "score",
        f"int(score >= {MIN_QUALITY}) AS predicted",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ``embeddings`` with the same label and cosine similarity >= 0.93, and pick one per group to keep."""
    return find_embedding_duplicates(read_corpus_table(spark, data_dir, "embeddings"))


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the email and IP addresses, card numbers, phone numbers and other PII in each document."""
    findings = find_personal_data(_read_documents(spark, data_dir))
    return findings.select(
        "doc_id", *_span_summary_columns(["email", "ip", "card", "phone"])
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    mix_plan = plan_mix(read_corpus_table(spark, data_dir, "documents"), SOURCE_MIX)
    return mix_plan.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return group_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def conversation_digests(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Apply the chat template, parse the turns and loss-mask text back out, and return their sizes and digests."""
    formatted = F.col("formatted")
    parsed = format_paths(build_paths_from_turns(turns), template).select(
        "conv_id",
        "formatted",
        template.read_turns(formatted).alias("turns"),
        template.read_loss_text(formatted, F.col("loss_spans")).alias("loss_text"),
    )
    return parsed.selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        r"sha2(array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), ''), 256) AS turns_sha256",
        "bigint(length(loss_text)) AS loss_chars",
        "sha2(loss_text, 256) AS loss_sha256",
        "bigint(length(formatted)) AS formatted_chars",
    )


def run_digests(docs: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Return each document's periodic run count and longest run, with digests of all runs and the collapsed text."""
    longest_run_sql = "array_min(transform(runs, run -> struct(-run.length, run))).run"
    runs_text_sql = r"array_join(transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\n')), '')"
    with_runs = find_periodic_runs(docs.select("doc_id", "text"), rule).withColumn(
        "longest", F.expr(longest_run_sql)
    )
    return with_runs.selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        "longest.*",
        "1000 * longest.length DIV longest.period AS exponent_milli",
        f"sha2({runs_text_sql}, 256) AS runs_sha256",
        "sha2(collapsed, 256) AS collapsed_sha256",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and whether its ``lang`` label was held out of training."""
    model = fit_language_model(
        read_corpus_table(spark, data_dir, "documents").where(
            f"NOT {_LANGUAGE_HOLDOUT_CONDITION}"
        )
    )
    predictions = identify_languages(_read_documents(spark, data_dir), model)
    return predictions.selectExpr(
        "doc_id", f"{_LANGUAGE_HOLDOUT_CONDITION} AS held_out", "lang_pred", "score"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_corpus_table(spark, data_dir, "documents"))


def _span_summary_columns(base_kinds: Sequence[str]) -> list[Column]:
    """Build columns for the count of ``spans`` per base kind, a digest of those spans, and all spans as a string."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    counts = [
        F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
        for kind in base_kinds
    ]
    digest = F.sha2(format_spans(filter_by_kind(*base_kinds)), 256)
    return [
        *counts,
        digest.alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    ]
