"""Corpus pipeline: filter toxic text, near duplicates and benchmark contamination, redact secrets, then tokenize.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the corpus tables, and processes all
rows of `docs`. All stages but the last preserve the input columns. Null and empty texts are treated as clean, and as
duplicates of each other. The second stage keeps one of each set of duplicate rows. Empty input gives empty output.
Long texts are never split or truncated, so memory use is proportional to text length.
"""

from pyspark.sql import DataFrame, SparkSession

from billsieve.llm import bpe, decontamination, secret_scan, simhash, toxicity
from billsieve.llm.corpus import default_tokenizer_path, read_documents, read_table
from billsieve.llm.queries import train_corpus_lexicon, token_digests
from billsieve.llm.vocabulary import Vocabulary
from billsieve.storage import create_scratch_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a lexicon trained on the `labels` table."""
    return toxicity.drop_toxic(docs, train_corpus_lexicon(spark, docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest doc_id in each cluster of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a mask and update `n_chars`, keeping all documents."""
    return secret_scan.redact_secrets(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token `ids`, token count, and digests of the ids and the decoded text."""
    return bpe.round_trip(docs, Vocabulary.load(default_tokenizer_path())).select(
        "doc_id", *token_digests(), "ids"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table. Each stage's output is written as Parquet and read by the next.

    Each stage writes to a new subdirectory of `output_dir`, which defaults to a temporary directory that exists for
    the lifetime of the application.
    """
    output_dir = output_dir or create_scratch_folder(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
