"""Predict the probability that an invoice group results in a finding, before its receipts arrive.

The model is a logistic regression on categorical features derived from the invoice table alone, such as supplier,
order number format, markup over the modal price, and whether the order line was billed twice or credited.
"""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billsieve.functions.sql import literal, aliased_columns
from billsieve.operators import discrepancies, prices, rollups
from billsieve.operators.matching import match_receipts
from billsieve.operators.skew import adaptive_skew_join
from billsieve.rules import DEFAULT_RULES, Rules
from billsieve.schemas import INVOICE_GROUP_KEY, ORDER_LINE_KEY
from billsieve.sources.tables import create_single_row_df
from billsieve.storage import materialize

# File names follow 810_<supplier>_<number><suffix>.txt. A longer suffix, such as '_r', indicates a resent invoice.
_FEATURES = {
    "supplier": "substring_index(filename, '_', 2)",
    "name_tail": "length(filename) - length(substring_index(filename, '_', 2))",
    "order_form": "concat(length(po_number), regexp_replace(po_number, '[0-9]+', '9'))",
    "sku_misspelt": "sku RLIKE '[a-z]| $'",
    "unit": "measure_unit",
    "line_count": "least(lines, 3)",
    "several_files": "several_files",
    "quantity_size": "floor(signum(quantity) * log2(1 + abs(quantity)))",
    "markup_size": "floor(0.5 + signum(markup) * log2(1 + 50 * abs(markup)))",
    "billed_again": "2 * int(invoice_date > first_billed) + int(invoice_date < last_billed)",
    "credited": "credited",
}


def features(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build one row of categorical features per invoice group with a non-null invoice date."""
    dated_lines = rollups.filter_eligible_invoices(lines, rules).filter(
        "invoice_date IS NOT NULL"
    )
    groups = dated_lines.groupBy(*INVOICE_GROUP_KEY).agg(
        *aliased_columns(
            filename="min(filename)",
            several_files="min(filename) <> max(filename)",
            lines="count(*)",
            quantity="sum(quantity)",
            highest_price="max(unit_price)",
        )
    )
    billed_date_expr = (
        f"IF(doc_type = {literal(rules.invoice_type)}, invoice_date, NULL)"
    )
    order_lines = lines.groupBy(*ORDER_LINE_KEY).agg(
        *aliased_columns(
            first_billed=f"min({billed_date_expr})",
            last_billed=f"max({billed_date_expr})",
            credited=f"bool_or(doc_type = {literal(rules.credit_type)})",
        )
    )
    modal_prices = prices.compute_modal_prices(prices.get_priced_lines(lines, rules))
    enriched_groups = adaptive_skew_join(
        adaptive_skew_join(groups, order_lines, ORDER_LINE_KEY),
        modal_prices,
        prices.ARTICLE_KEY,
        "left",
    )
    feature_exprs = {
        name: f"coalesce(string({expr}), 'unknown')" for name, expr in _FEATURES.items()
    }
    markup = aliased_columns(markup="highest_price / usual_price - 1")
    return enriched_groups.select("*", *markup).select(
        *INVOICE_GROUP_KEY, *aliased_columns(**feature_exprs)
    )


def with_labels(
    groups: DataFrame,
    lines: DataFrame,
    receipts: DataFrame,
    as_of: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Add `label`: 1 if reconciling the group at `as_of` yields any finding, regardless of invoice date, else 0."""
    labels = (
        discrepancies.with_finding(match_receipts(lines, receipts, rules), as_of, rules)
        .filter("finding <> ''")
        .selectExpr(
            "struct(po_number, sku, edi_date AS invoice_date, edi_measure_unit AS measure_unit) AS group_key"
        )
        .distinct()
        .withColumn("label", F.lit(1))
    )
    keyed_groups = groups.withColumn("group_key", F.struct(*INVOICE_GROUP_KEY))
    return (
        keyed_groups.join(labels, "group_key", "left")
        .drop("group_key")
        .fillna({"label": 0})
    )


def train(labeled_features: DataFrame, path: str) -> PipelineModel:
    """Fit the model on labeled features and save it to the new directory `path`."""
    # A half-weight pseudo-example per class keeps the fit defined when the training data is empty or single-class.
    prior = create_single_row_df(
        labeled_features.sparkSession, **dict.fromkeys(_FEATURES, "unknown")
    )
    examples = (
        labeled_features.groupBy(*_FEATURES, "label")
        .agg(*aliased_columns(weight="double(count(*))"))
        .unionByName(
            prior.selectExpr("*", "explode(array(0, 1)) AS label", "0.5D AS weight")
        )
        .orderBy(*_FEATURES, "label", "weight")
    )
    hasher = FeatureHasher(
        inputCols=list(_FEATURES), outputCol="features", numFeatures=2**14
    )
    regression = LogisticRegression(
        weightCol="weight", family="binomial", regParam=0.01, maxIter=20, tol=1e-4
    )
    model = Pipeline(stages=[hasher, regression]).fit(materialize(examples))
    model.save(path)
    # Reload: the fitted model references the session, which is not serializable once it has observed a query.
    return load(path)


def load(path: str) -> PipelineModel:
    """Load a model saved by `train`."""
    return PipelineModel.load(path)


def score(model: PipelineModel, groups: DataFrame) -> DataFrame:
    """Replace the feature columns built by `features` with `score`, the predicted probability of a finding."""
    passthrough_cols = [name for name in groups.columns if name not in _FEATURES]
    # Round to remove floating-point noise that depends on task completion order during training.
    return model.transform(groups).select(
        *passthrough_cols, F.round(vector_to_array("probability")[1], 4).alias("score")
    )
