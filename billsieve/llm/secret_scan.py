"""Detect secrets in text using known patterns and statistical randomness tests.

A token's encoding is inferred as the smallest common alphabet that contains all of its characters. The token is then
tested against that alphabet with chi-squared uniformity tests (per symbol and per symbol class), a runs test and a
serial correlation test. Words, identifiers, paths and counters fail at least one test, while keys pass all of them.

A token is treated as a secret unless the null hypothesis of randomness is rejected. The Benjamini-Hochberg procedure
controls the false discovery rate per document: the expected fraction of dismissed tokens that are actually random is
at most `fdr`. Hypothesis weights decrease with token length, because the tests have little power on short tokens,
while long tokens should only be dismissed on strong evidence.

All computation is row-local and uses only built-in Spark functions.
"""

from functools import reduce
from operator import or_
from string import ascii_lowercase as LOWER
from string import ascii_uppercase as UPPER
from string import digits as DIGITS

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billsieve.llm.batches import sanitized_text
from billsieve.llm.spans import combine_spans, let, matches, redact

KNOWN_KINDS = ("assign", "access", "hex")
FDR = 0.02

# Known secret patterns: a credential assignment, a cloud access key id, and a long hexadecimal string.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{12,}"
HEX_PATTERN = "[0-9a-f]{32,}"
MIN_ASSIGNED_LENGTH = 8

# Alphabets of common key encodings, ordered by ascending size.
ENCODINGS = {
    "hex": DIGITS + LOWER[:6],
    "upper-case hex": DIGITS + UPPER[:6],
    "base32": UPPER + DIGITS[2:8],
    "base36": DIGITS + LOWER,
    "upper-case base36": DIGITS + UPPER,
    "base62": DIGITS + UPPER + LOWER,
    "base64": UPPER + LOWER + DIGITS + "+/",
    "base64url": UPPER + LOWER + DIGITS + "_-",
}

# A chi-squared test needs an expected count of at least 1 per symbol (Cochran, 1954). No encoding meets that below
# this length, so the tests would almost never reject and every short identifier would be flagged as a key.
MIN_LENGTH = min(map(len, ENCODINGS.values()))

# Symbol classes whose frequencies differ between natural text and random strings.
SYMBOL_CLASSES = (
    DIGITS,
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "AEIOU",
    "BCDFGHJKLMNPQRSTVWXYZ",
    "+/_-",
)

_SYMBOL_PATTERN = r"[\w+/-]"
# Plain numbers and lowercase, uppercase or capitalized words are not treated as encoded tokens.
_PLAIN_TOKEN_PATTERN = rf"(?:[A-Z]?[a-z]++|[A-Z]++|[0-9]++)(?!{_SYMBOL_PATTERN})"


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _count_symbols(text: Column, symbols: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, symbols, ""))).cast("double")


def _normal_tail(z: Column) -> Column:
    """Return P(Z > z) using the logistic approximation of Bowling et al. (2009)."""
    return let(z, lambda x: 1 / (1 + F.exp(1.5976 * x + 0.07056 * x**3)))


def _chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Return P(X > statistic) using the cube-root approximation of Wilson and Hilferty (1931)."""
    return let(
        dof,
        lambda k: _normal_tail(
            (F.cbrt(statistic / k) - 1 + 2 / (9 * k)) / F.sqrt(2 / (9 * k))
        ),
    )


def _symbol_uniformity_p_value(token: Column, alphabet: Column) -> Column:
    size, length = F.length(alphabet), F.length(token)
    squared_counts = F.transform(
        F.split(alphabet, ""),
        lambda symbol: (length - F.length(F.replace(token, symbol))) ** 2,
    )
    return _chi_squared_tail(
        _array_sum(squared_counts) * size / length - length, size - 1
    )


def _class_uniformity_p_value(token: Column, alphabet: Column) -> Column:
    observed = F.array(*(_count_symbols(token, symbols) for symbols in SYMBOL_CLASSES))
    expected_per_symbol = F.length(token) / F.length(alphabet)
    expected = F.array(
        *(
            _count_symbols(alphabet, symbols) * expected_per_symbol
            for symbols in SYMBOL_CLASSES
        )
    )
    terms = F.zip_with(
        observed, expected, lambda obs, exp: F.when(exp > 0, (obs - exp) ** 2 / exp)
    )
    return let(
        F.array_compact(terms),
        lambda cells: _chi_squared_tail(_array_sum(cells), F.size(cells) - 1),
    )


def _independence_p_value(scores: Column) -> Column:
    """Return the two-sided p-value for lag-1 autocorrelation, assuming scores with mean 0 and variance 1."""
    num_pairs = F.size(scores) - 1
    products = F.zip_with(
        F.slice(scores, 1, num_pairs), F.slice(scores, 2, num_pairs), lambda x, y: x * y
    )
    return 2 * _normal_tail(F.abs(_array_sum(products)) / F.sqrt(num_pairs))


def _order_p_values(token: Column, alphabet: Column) -> Column:
    """Return p-values for runs above and below the alphabet midpoint and serial correlation of alphabet positions."""
    size = F.length(alphabet)
    mean = (size + 1) / 2
    stddev = F.sqrt((size**2 - 1) / 12)
    z_scores = F.transform(
        F.split(token, ""),
        lambda symbol: (F.position(symbol, alphabet) - mean) / stddev,
    )

    def compute_p_values(scores: Column) -> Column:
        return F.array(
            let(
                F.transform(scores, lambda score: F.signum(score)),
                _independence_p_value,
            ),
            _independence_p_value(scores),
        )

    return let(z_scores, compute_p_values)


def randomness_p_values(token: Column) -> Column:
    """Return a token's p-values for the symbol uniformity, class uniformity, runs and serial correlation tests.

    The result is null if the token matches no known encoding.
    """

    def run_tests(alphabet: Column) -> Column:
        uniformity = F.array(
            _symbol_uniformity_p_value(token, alphabet),
            _class_uniformity_p_value(token, alphabet),
        )
        return F.when(
            alphabet.isNotNull(), F.concat(uniformity, _order_p_values(token, alphabet))
        )

    candidates = (
        F.when(F.translate(token, alphabet, "") == "", alphabet)
        for alphabet in ENCODINGS.values()
    )
    return let(F.coalesce(*candidates), run_tests)


def filter_not_rejected(hypotheses: Column, fdr: float) -> Column:
    """Return the elements not rejected by the Benjamini-Hochberg procedure, based on their weighted p-value `p`."""
    significant = F.filter(
        F.sort_array(hypotheses["p"]),
        lambda p, i: p <= fdr * (i + 1) / F.size(hypotheses),
    )
    return let(
        F.array_max(significant),
        lambda cutoff: F.filter(
            hypotheses, lambda x: cutoff.isNull() | (x["p"] > cutoff)
        ),
    )


def _random_tokens(text: Column, fdr: float, min_length: int) -> Column:
    def weighted_p_value(token: Column) -> Column:
        # The tests are not independent, so combine them with the Bonferroni correction.
        combined = let(
            randomness_p_values(token),
            lambda p_values: F.array_min(p_values) * F.size(p_values),
        )
        return F.coalesce(combined * F.length(token) / min_length, F.lit(0.0))

    def with_p_value(token: Column) -> Column:
        return token.withField(
            "p", let(F.rtrim(token["value"], F.lit("=")), weighted_p_value)
        )

    pattern = rf"(?<!{_SYMBOL_PATTERN})(?={_SYMBOL_PATTERN}{{{min_length}}})(?!{_PLAIN_TOKEN_PATTERN}){_SYMBOL_PATTERN}++={{0,2}}"
    return let(
        F.transform(matches(text, pattern), with_p_value),
        lambda tokens: filter_not_rejected(tokens, fdr),
    )


def secret_spans(fdr: float = FDR, min_length: int = MIN_LENGTH) -> Column:
    """Return the spans of `text` that contain a secret, each labeled with one of `KNOWN_KINDS` or 'random'.

    Spans of different kinds may overlap. Only tokens of at least `min_length` characters are tested for randomness.
    Lowering it detects shorter keys at the cost of more false positives.
    """
    if min_length < 2:
        raise ValueError("the tests need tokens of at least two characters")

    def meets_min_length(assignment: Column) -> Column:
        return (
            F.length(F.regexp_extract(assignment["value"], ASSIGNMENT_PATTERN, 2))
            >= MIN_ASSIGNED_LENGTH
        )

    def scan(text: Column) -> Column:
        def prefilter_text(*substrings: str) -> Column:
            return F.when(reduce(or_, map(text.contains, substrings)), text).otherwise(
                ""
            )

        return combine_spans(
            assign=F.filter(
                matches(prefilter_text("=", ":"), ASSIGNMENT_PATTERN), meets_min_length
            ),
            access=matches(prefilter_text("AKIA"), ACCESS_KEY_PATTERN),
            hex=matches(text, HEX_PATTERN),
            random=_random_tokens(text, fdr, min_length),
        )

    return let(sanitized_text(), scan)


def find_secrets(
    docs: DataFrame, fdr: float = FDR, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Add a `spans` column with the `secret_spans` of each text. Null or empty texts have no spans.

    Returns one row per input row, including duplicates, so empty input gives empty output. Long texts are
    scanned without truncation.
    """
    return docs.withColumn("spans", secret_spans(fdr, min_length))


def redact_secrets(
    docs: DataFrame,
    fdr: float = FDR,
    mask: str = "[SECRET]",
    min_length: int = MIN_LENGTH,
) -> DataFrame:
    """Replace every secret in `docs` with `mask` using `spans.redact`. All rows are preserved."""
    return redact(docs, secret_spans(fdr, min_length), mask)
