"""Corpus table readers and DataFrame utilities shared across operators."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billsieve.storage import create_scratch_folder, get_size_bytes


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `documents` table, repartitioning it if it is too small for Spark to split across all cores."""
    documents = read_table(spark, folder, "documents")
    split_bytes = spark._jconf.filesOpenCostInBytes()
    size_bytes = get_size_bytes(spark, f"{folder}/documents.parquet")
    n_cores = spark.sparkContext.defaultParallelism
    return (
        documents.repartition(n_cores)
        if split_bytes < size_bytes < n_cores * split_bytes
        else documents
    )


def default_tokenizer_path(filename: str = "byte_bpe_50k.json") -> str:
    """Return the path of a file under `$TOKENIZER_DIR`. Defaults to the byte-level BPE tokenizer."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def held_out() -> Column:
    """Return whether `doc_id` is in the 25% holdout split, which is used for evaluation and never for training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def with_struct_fields(
    rows: DataFrame, struct_col: Column, *field_names: str
) -> DataFrame:
    """Add the given struct fields to `rows` as top-level columns."""
    return rows.withColumns({name: struct_col[name] for name in field_names})


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to `name` until it no longer collides with a column of `rows`."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def stored(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet in shared storage. Repetitive data takes far less space than in a checkpoint."""
    path = f"{create_scratch_folder(rows.sparkSession, 'rows')}/table"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def deterministic_sample(rows: DataFrame, sample_size: int, *keys: str) -> DataFrame:
    """Sample up to `sample_size` rows by hashing `keys`, so the result is independent of partitioning."""
    hash_fraction = F.pmod(F.xxhash64(*keys), F.lit(2**53)) / 2**53
    # Without this prefilter, every task would emit its own top `sample_size` rows.
    candidates = rows.filter(hash_fraction * rows.count() < 2 * sample_size + 100)
    return candidates.orderBy(hash_fraction, *rows.columns).limit(sample_size)


def estimate_block_count(rows: DataFrame, block_bytes: int) -> int:
    """Estimate how many blocks are needed for each to hold at most roughly `block_bytes` of `text`."""
    return (
        1
        + rows.selectExpr("nvl(sum(16L + octet_length(text)), 0)").first()[0]
        // block_bytes
    )


def split_into_blocks(rows: DataFrame, key: str, block_bytes: int) -> list[DataFrame]:
    """Hash-partition `rows` by `key` into the number of DataFrames given by `estimate_block_count`."""
    n_blocks = estimate_block_count(rows, block_bytes)
    return [
        rows.filter(F.pmod(F.xxhash64(key), n_blocks) == block)
        for block in range(n_blocks)
    ]
