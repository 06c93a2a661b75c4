"""Predict a SKU from its free-text description.

There are about as many classes as descriptions, and each word is shared by thousands of products, so neither
per-class weights nor an inverted index would scale. The model is a lookup table of *signatures*: hashes of a
description's word set and of subsets with a few words removed. Two descriptions of the same product share a signature
even if words were dropped, reordered, abbreviated or truncated. Each signature maps to one SKU, so prediction is an
equi-join with a few rows per description.
"""

from pyspark.sql import DataFrame, SparkSession

from billsieve.functions.sql import literal, aliased_columns, evaluate_once
from billsieve.operators.skew import prevent_broadcast, adaptive_skew_join
from billsieve.rules import DEFAULT_RULES, Rules
from billsieve.schemas import BIGINT, STRING, schema

_MODEL_SCHEMA = schema(signature=BIGINT, sku=STRING, support=BIGINT, rivals=BIGINT)

# Suppliers abbreviate by truncating each word to this many characters.
_ABBREVIATED_LENGTH = 5

# A truncated description still matches if it is missing up to this many trailing words.
_MAX_DROPPED_WORDS = 4


def _explode_signatures(descriptions: DataFrame) -> DataFrame:
    """Explode to one row per signature of `description`, with the `percent` of words that the signature retains."""

    def xor_hashes(hashes: str) -> str:
        return f"aggregate({hashes}, 0L, (so_far, word) -> so_far ^ word)"

    words_expr = r"filter(split(lower(description), '[\\s,;]+'), word -> word <> '')"
    word_hashes_expr = f"""array(
        array_distinct(transform(words, word -> xxhash64(word))),
        array_distinct(transform(words, word -> xxhash64(left(word, {_ABBREVIATED_LENGTH}), 'abbreviated'))))"""
    suffix_hash_expr = xor_hashes("slice(hashes, -n, n)")
    signatures_expr = f"""concat(
        array(struct(whole AS signature, 0 AS dropped)),
        transform(hashes, word -> struct(whole ^ word AS signature, 1 AS dropped)),
        transform(sequence(2, {_MAX_DROPPED_WORDS}), n -> struct(whole ^ {suffix_hash_expr} AS signature, n AS dropped)))"""
    input_cols = descriptions.columns
    return (
        descriptions.select("*", *aliased_columns(words=evaluate_once(words_expr)))
        .select(*input_cols, *aliased_columns(hashes=f"explode({word_hashes_expr})"))
        .select(
            "*",
            *aliased_columns(
                word_count="size(hashes)", whole=evaluate_once(xor_hashes("hashes"))
            ),
        )
        .selectExpr(*input_cols, "word_count", f"inline({signatures_expr})")
        .filter("word_count > 0 AND (dropped = 0 OR word_count - dropped >= 2)")
        .selectExpr(
            *input_cols,
            "signature",
            "100 * (word_count - dropped) DIV word_count AS percent",
        )
    )


def build_training_examples(
    lines: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count invoice lines per description and SKU, excluding null descriptions and uncoded SKUs."""
    coded_lines = lines.filter(
        f"description IS NOT NULL AND sku <> {literal(rules.uncoded_sku)}"
    )
    return coded_lines.groupBy("description", "sku").agg(
        *aliased_columns(lines="count(*)")
    )


def train(lines: DataFrame, path: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Learn the signature-to-SKU mapping, write it to the new directory `path` and return it reloaded."""
    sku_weights = (
        _explode_signatures(build_training_examples(lines, rules))
        .groupBy("signature", "sku")
        .agg(*aliased_columns(weight="sum(lines * percent)"))
    )
    top_sku_aggs = aliased_columns(
        sku="min_by(sku, struct(-weight, sku))",
        support="max(weight)",
        rivals="sum(weight) - max(weight)",
    )
    sku_weights.groupBy("signature").agg(*top_sku_aggs).write.parquet(path)
    return load(lines.sparkSession, path)


def load(spark: SparkSession, path: str) -> DataFrame:
    """Load a model saved by `train`."""
    return spark.read.schema(_MODEL_SCHEMA).parquet(path)


def predict(model: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the `predicted_sku` (null if nothing matches) and `confidence` for each distinct description.

    Each signature votes for its SKU, weighted by the fraction of words it retains and the SKU's share of its support.
    Confidence is the top SKU's vote share multiplied by the strength of its best signature.
    """
    descriptions = lines.select("description").dropna().distinct()
    # Votes are integers so that their sums do not depend on row order.
    strength_expr = "percent / 100 * support / (support + rivals)"
    return (
        adaptive_skew_join(
            prevent_broadcast(_explode_signatures(descriptions)), model, ["signature"]
        )
        .selectExpr("description", "sku", f"{strength_expr} AS strength")
        .unionByName(
            descriptions.selectExpr("description", "NULL AS sku", "0D AS strength")
        )
        .groupBy("description", "sku")
        .agg(
            *aliased_columns(
                votes="sum(ceil(1e6 * power(strength, 4)))", strength="max(strength)"
            )
        )
        .groupBy("description")
        .agg(
            *aliased_columns(
                winner="min(struct(-votes AS rank, sku, strength))",
                share="try_divide(max(votes), sum(votes))",
            )
        )
        .selectExpr(
            "description",
            "winner.sku AS predicted_sku",
            "nvl(share * winner.strength, 0) AS confidence",
        )
    )
