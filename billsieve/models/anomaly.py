"""Anomaly scoring for invoice files based on size, amount, timing and price.

The model is one histogram per feature (after Goldstein and Dengel, "Histogram-based Outlier Score", 2012). A feature's
score is the log ratio of the most frequent bin's count to the count of the file's bin. Training is unsupervised and
takes a single aggregation, and scoring reports which feature contributed most.
"""

from pyspark.sql import DataFrame, SparkSession

from billsieve.functions import money
from billsieve.functions.sql import literal, aliased_columns, named_struct
from billsieve.operators import prices
from billsieve.operators.rollups import with_exact_price
from billsieve.operators.skew import adaptive_skew_join
from billsieve.rules import DEFAULT_RULES, Rules
from billsieve.schemas import BIGINT, STRING, schema

_MODEL_SCHEMA = schema(trait=STRING, bin=BIGINT, files=BIGINT)

_MISSING_BIN = -(10**6)


def _log_scale_bin(value: str) -> str:
    """Return a SQL expression that assigns `value` to bins doubling in width on either side of zero."""
    return f"ceil(log2(1 + abs({value}))) * bigint(signum({value}))"


_BIN_EXPRESSIONS = {
    "LINE_COUNT": _log_scale_bin("lines"),
    "QUANTITY": _log_scale_bin("largest_quantity"),
    "AMOUNT": _log_scale_bin("amount"),
    "PRICE": _log_scale_bin("10 * price_gap"),
    "FREE_GOODS": "ceil(2 * free_lines / lines)",
    "WEEKDAY": "dayofweek(invoice_date)",
    "MONTH": "12 * year(invoice_date) + month(invoice_date)",
}

# Features within a group tend to be correlated, so only the highest-scoring one in each group contributes.
_FEATURE_GROUPS = (
    ("LINE_COUNT", "QUANTITY", "AMOUNT"),
    ("PRICE", "FREE_GOODS"),
    ("WEEKDAY", "MONTH"),
)


def build_file_profiles(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate features per file. `price_gap` is the largest absolute log ratio of price to the SKU's modal price."""
    modal_prices = prices.compute_modal_prices(prices.get_priced_lines(lines, rules))
    feature_aggs = aliased_columns(
        invoice_date="min(invoice_date)",
        lines="count(*)",
        amount=f"double({money.round_to_cents('sum(quantity * price)')})",
        largest_quantity="max(abs(bigint(quantity)))",
        price_gap="nvl(max(abs(ln(double(price) / usual_price))), 0)",
        free_lines="count_if(price = 0)",
    )
    return (
        adaptive_skew_join(
            with_exact_price(lines), modal_prices, prices.ARTICLE_KEY, "left"
        )
        .groupBy("filename")
        .agg(*feature_aggs)
    )


def _feature_bin(feature: str) -> str:
    return f"nvl(bigint({_BIN_EXPRESSIONS[feature]}), {_MISSING_BIN})"


def train(profiles: DataFrame, path: str) -> DataFrame:
    """Count file profiles per feature and bin, write the model to the new directory `path` and return it reloaded."""
    bins = ", ".join(
        named_struct(trait=literal(feature), bin=_feature_bin(feature))
        for feature in _BIN_EXPRESSIONS
    )
    binned = profiles.selectExpr(f"inline(array({bins}))")
    binned.groupBy("trait", "bin").agg(
        *aliased_columns(files="count(*)")
    ).write.parquet(path)
    return load(profiles.sparkSession, path)


def load(spark: SparkSession, path: str) -> DataFrame:
    """Load a model saved by `train`."""
    return spark.read.schema(_MODEL_SCHEMA).parquet(path)


def score(
    model: DataFrame, profiles: DataFrame, review_threshold: float = 4.6
) -> DataFrame:
    """Add an anomaly `score`, the highest-scoring feature as `reason`, and a `review` flag to file profiles.

    The score is the Euclidean norm of the feature group scores. The default threshold corresponds to a file
    with a single feature whose bin is a hundred times rarer than the most frequent bin.
    """
    # Bins are logarithmic or calendar-based, so the model is small enough to pass as a scalar subquery.
    histograms = (
        model.groupBy("trait")
        .agg(
            *aliased_columns(
                histogram=named_struct(
                    peak="max(files)",
                    files="map_from_entries(collect_list(struct(bin, files)))",
                )
            )
        )
        .selectExpr("map_from_entries(collect_list(struct(trait, histogram)))")
    )
    feature_scores = {
        f"_{feature}": f"log1p(nvl(_model.{feature}.peak, 0)) - log1p(nvl(_model.{feature}.files[{_feature_bin(feature)}], 0))"
        for feature in _BIN_EXPRESSIONS
    }
    sum_of_squares = " + ".join(
        f"power(greatest({', '.join(f'_{feature}' for feature in group)}), 2)"
        for group in _FEATURE_GROUPS
    )
    score_structs = ", ".join(
        named_struct(surprise=f"_{feature}", trait=literal(feature))
        for feature in _BIN_EXPRESSIONS
    )
    return (
        profiles.withColumn("_model", histograms.scalar())
        .select(*profiles.columns, *aliased_columns(**feature_scores))
        .select(
            *profiles.columns,
            *aliased_columns(
                score=f"round(sqrt({sum_of_squares}), 4)",
                reason=f"greatest({score_structs}).trait",
            ),
        )
        .select("*", *aliased_columns(review=f"score >= {float(review_threshold)}"))
    )
