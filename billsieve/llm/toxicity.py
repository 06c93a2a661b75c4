"""Lexicon-based toxicity scoring, using Aho-Corasick matching on text normalized to undo obfuscation.

A text's score is the logistic function of a bias plus the weighted sum of its matches, scaled by a bounded factor that
decreases with text length. Repeated words contribute the square root of their count, and matches inside an exception
phrase are ignored. `fit` learns additional terms and all weights from labeled data.
"""

import re
import unicodedata
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import accumulate, pairwise
from math import sqrt

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billsieve.functions.sql import aliased_columns
from billsieve.llm.batches import to_code_points, map_texts, offsets, translate
from billsieve.llm.corpus import deterministic_sample, stored, with_struct_fields
from billsieve.operators.skew import broadcast_if_small
from billsieve.storage import materialize

THRESHOLD = 0.3

# Common English insults. A trailing asterisk matches a word prefix instead of a whole word.
INSULTS = (
    "asshole*",
    "bastard*",
    "bitch*",
    "clown",
    "cretin*",
    "disgusting",
    "dumbass*",
    "fuck*",
    "go to hell",
    "idiot*",
    "imbecile*",
    "jackass*",
    "kill yourself",
    "loser",
    "losers",
    "moron",
    "moronic",
    "morons",
    "pathetic",
    "piece of shit",
    "scum",
    "scumbag*",
    "shut up",
    "stupid*",
    "trash",
    "worthless",
)

# Insults that are also everyday words, so a single match is not enough to flag a text as toxic.
MILD_INSULTS = (
    "clown",
    "disgusting",
    "loser",
    "losers",
    "pathetic",
    "scum",
    "trash",
    "worthless",
)

# Harmless phrases that contain one of the insults.
EXCEPTIONS = (
    "circus clown*",
    "clown fish*",
    "idiot proof",
    "idiotyp*",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash bin",
    "trash can",
    "trash cans",
    "trash collect*",
)

# Maps each Latin letter to its Cyrillic and Greek homoglyphs. I and l are also treated as identical.
HOMOGLYPHS = {
    "a": "аАαΑ",
    "b": "вВβΒ",
    "c": "сС",
    "d": "ԁ",
    "e": "еЕεΕ",
    "h": "нНһΗ",
    "i": "lLіІιΙı",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "пηΝ",
    "o": "оОοΟ",
    "p": "рРρΡ",
    "r": "г",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУγΥ",
    "z": "Ζ",
}

# Leetspeak digits and symbols, mapped to the letters they replace.
SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
}

_HOMOGLYPH_TO_LATIN = {
    homoglyph: letter
    for letter, homoglyphs in HOMOGLYPHS.items()
    for homoglyph in homoglyphs
}
_SUBSTITUTION_TABLE = str.maketrans(SUBSTITUTIONS)
_SUBSTITUTION_PATTERN = re.compile(r"[0-9@$!][^ ]*")
_DECORATION_PATTERN = re.compile(r"^[@!]+|(?<![@!])[@!]++$|[@$!]{3,}")
_INVISIBLE = 0

# Weights are log-odds for one match in a text of this many words.
_TYPICAL_WORD_COUNT = 300
_SEED_WEIGHT = 4.5
_MILD_WEIGHT = 2.5
# Maximum fraction by which a match is scaled up in short texts or down in long ones.
_LENGTH_EFFECT = 0.5
_STEM_LENGTHS = (4, 5, 6, 7)
# A candidate term must be at least this many times as frequent in toxic examples as in clean ones.
_MIN_LIFT = 3
_TERMS_PER_EXAMPLE = 16
# Cap the bias so that a text with no matches stays below the threshold regardless of class balance.
_MAX_BIAS = -2.0


def _normalize_char(character: str) -> int:
    """Return the normalized code point, mapping word separators to a space and invisible characters to `_INVISIBLE`."""
    base = unicodedata.normalize("NFKD", character)[0]
    if unicodedata.category(base) in ("Mn", "Me", "Cf"):
        return _INVISIBLE
    lower = base.lower()[0]
    return (
        ord(_HOMOGLYPH_TO_LATIN.get(base) or _HOMOGLYPH_TO_LATIN.get(lower, lower))
        if base.isalnum() or base in SUBSTITUTIONS
        else ord(" ")
    )


def _decode_leetspeak(text: str) -> str:
    """Strip decorative symbols and decode leetspeak in words that contain at least one letter.

    An exclamation mark inside a word may also be a word separator, so both variants are emitted.
    """
    parts, last_end = [], 0
    for match in _SUBSTITUTION_PATTERN.finditer(text):
        start = text.rfind(" ", last_end, match.start()) + 1
        word = _DECORATION_PATTERN.sub(" ", text[start : match.end()])
        if "!" in word:
            word = f"{word} {word.replace('!', ' ')}"
        parts += text[last_end:start], (
            word.translate(_SUBSTITUTION_TABLE) if any(map(str.isalpha, word)) else word
        )
        last_end = match.end()
    return "".join([*parts, text[last_end:]])


def normalize_and_tokenize(texts: list[str]) -> list[list[str]]:
    """Split each text into words after normalizing case, accents, invisible characters, homoglyphs and leetspeak."""
    normalized = (
        translate(to_code_points("".join(texts)), _normalize_char)
        .tobytes()
        .decode("utf-32-le")
    )
    text_offsets = offsets([len(text) for text in texts]).tolist()
    cleaned_texts = (
        normalized[start:stop].replace(chr(_INVISIBLE), "")
        for start, stop in pairwise(text_offsets)
    )
    return [_decode_leetspeak(text).split() for text in cleaned_texts]


@dataclass(frozen=True)
class Lexicon:
    """Weighted words, phrases and prefixes (`idiot*`), plus exception phrases that suppress their matches.

    `bias` is the log-odds of a text with no matches.
    """

    weights: Mapping[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    bias: float = -5.0


SEED_LEXICON = Lexicon(
    dict.fromkeys(INSULTS, _SEED_WEIGHT) | dict.fromkeys(MILD_INSULTS, _MILD_WEIGHT)
)


class _LexiconMatcher:
    """Matches a lexicon's terms and exceptions with a single Aho-Corasick automaton."""

    def __init__(self, lexicon: Lexicon):
        self.automaton = ahocorasick.Automaton()
        entries = [*lexicon.weights, *lexicon.exceptions]
        for entry, words in zip(entries, normalize_and_tokenize(entries), strict=True):
            if words:
                term = None if entry in lexicon.exceptions else entry
                pattern = self.pattern(" ".join(words) + "*" * entry.endswith("*"))
                self.automaton.add_word(pattern, (term, len(pattern)))
        self.automaton.make_automaton()

    @staticmethod
    def pattern(normalized_term: str) -> str:
        return f" {normalized_term} ".removesuffix("* ")

    def matches(self, words: list[str]) -> dict[str, float]:
        """Return square-root-scaled hit counts per term, ignoring matches inside exception phrases."""
        text = f" {' '.join(words)} "
        raw_matches = self.automaton.iter(text) if len(self.automaton) else ()
        spans = [
            (end + 2 - length, text.index(" ", end), term)
            for end, (term, length) in raw_matches
        ]
        exception_spans = sorted(
            (start, stop) for start, stop, term in spans if term is None
        )
        starts = [start for start, _ in exception_spans]
        max_stops = [-1, *accumulate((stop for _, stop in exception_spans), max)]
        valid_spans = (
            span for span in spans if max_stops[bisect_right(starts, span[0])] < span[1]
        )
        hits = defaultdict(float)
        for (term, _), count in Counter(
            (term, text[start:stop]) for start, stop, term in valid_spans
        ).items():
            hits[term] += sqrt(count)
        return hits


def _length_factor(words: list[str]) -> float:
    return 1 + _LENGTH_EFFECT * (_TYPICAL_WORD_COUNT - len(words)) / (
        _TYPICAL_WORD_COUNT + len(words)
    )


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def score_toxicity(lexicon: Lexicon) -> Column:
    """Return a struct column with the toxicity `score` of `text` (0 to 1) and the matched `terms`."""

    def match_lexicon(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = _LexiconMatcher(lexicon)
        for texts in batches:
            raw_scores, terms = [], []
            for words in normalize_and_tokenize(texts.to_pylist()):
                term_hits = matcher.matches(words)
                weight = sum(
                    lexicon.weights[term] * hits for term, hits in term_hits.items()
                )
                raw_scores.append(weight * _length_factor(words))
                terms.append(sorted(term_hits))
            fields = [
                pa.array(_logistic(lexicon.bias + np.array(raw_scores))),
                pa.array(terms, pa.list_(pa.string())),
            ]
            yield pa.StructArray.from_arrays(fields, ["score", "terms"])

    return map_texts(match_lexicon, "score double, terms array<string>")


def score(docs: DataFrame, lexicon: Lexicon = SEED_LEXICON) -> DataFrame:
    """Add each document's toxicity `score` and matched `terms`. Null and empty texts have no matches.

    Returns one row per input row, including duplicates. Long texts are scored in full, so memory use is
    proportional to text length.
    """
    return with_struct_fields(docs, score_toxicity(lexicon), "score", "terms")


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon = SEED_LEXICON, threshold: float = THRESHOLD
) -> DataFrame:
    """Return rows scoring below `threshold`, unchanged. Null texts, empty texts and clean duplicates are kept."""
    return docs.where(score_toxicity(lexicon)["score"] < threshold)


def _count_term_hits(examples: DataFrame, seed_lexicon: Lexicon) -> DataFrame:
    """Compute per-example `hits` for each seed term and each candidate word or prefix."""

    def count_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = _LexiconMatcher(seed_lexicon)
        for texts in batches:
            rows = []
            for words in normalize_and_tokenize(texts.to_pylist()):
                hits = defaultdict(float)
                for word, count in Counter(words).items():
                    terms = [
                        word,
                        *(
                            word[:length] + "*"
                            for length in _STEM_LENGTHS
                            if len(word) >= length
                        ),
                    ]
                    if not any(
                        matcher.pattern(term) in matcher.automaton for term in terms
                    ):
                        for term in terms:
                            hits[term] += sqrt(count)
                rows.append(
                    (
                        list((hits | matcher.matches(words)).items()),
                        _length_factor(words),
                    )
                )
            yield pa.array(
                rows,
                pa.struct(
                    {"hits": pa.map_(pa.string(), pa.float64()), "factor": pa.float64()}
                ),
            )

    counts_col = map_texts(count_terms, "hits map<string, double>, factor double")
    example_counts = stored(
        examples.select("example", "toxic", counts_col.alias("counted"))
    )
    return example_counts.selectExpr(
        "example", "toxic", "counted.factor", "explode(counted.hits) AS (term, hits)"
    )


def _select_candidate_terms(
    term_hits: DataFrame, class_counts: Counter[bool], max_terms: int
) -> list[str]:
    """Return up to `max_terms` terms with the most votes from toxic examples.

    Each example votes only for its top-ranked terms, so rare words from near-duplicate texts cannot dominate.
    """
    lift = f"(sum(IF(toxic, hits, 0)) / {class_counts[True] + 1}) / ((sum(IF(toxic, 0, hits)) + 0.5) / {class_counts[False] + 1})"
    term_stats = term_hits.groupBy("term").agg(
        *aliased_columns(lift=f"round({lift}, 6)", toxic_examples="count_if(toxic)")
    )
    high_lift_terms = broadcast_if_small(
        term_stats.where(f"toxic_examples > 1 AND lift >= {_MIN_LIFT}")
    )
    rank_window = Window.partitionBy("example").orderBy(
        F.expr("hits * log(lift) * log(toxic_examples)").desc(), "term"
    )
    ranked = (
        term_hits.where("toxic")
        .join(high_lift_terms, "term")
        .withColumn("place", F.row_number().over(rank_window))
    )
    votes = ranked.where(F.col("place") <= _TERMS_PER_EXAMPLE).groupBy("term").count()
    return [row.term for row in votes.orderBy(F.desc("count"), "term").head(max_terms)]


def _fit_weights(
    features_pdf: pd.DataFrame,
    class_counts: Counter[bool],
    seed_lexicon: Lexicon,
    steps: int = 400,
) -> Lexicon:
    """Fit a logistic regression with non-negative weights.

    Seed terms are L2-regularized towards their initial weights. Other terms get an L1 penalty, so they are kept
    only if they explain examples that the remaining terms do not.
    """
    learning_rate = 0.2
    l2_penalty = 0.1
    l1_penalty = 0.7
    (term_idx, terms), (example_idx, _) = pd.factorize(
        features_pdf["term"]
    ), pd.factorize(features_pdf["example"])
    labels = features_pdf.groupby(example_idx)["toxic"].first().to_numpy(bool)
    unmatched_counts = [
        class_counts[label] - np.count_nonzero(labels == label)
        for label in (True, False)
    ]
    labels, values = (
        np.append(labels, np.repeat([True, False], unmatched_counts)),
        features_pdf["value"].to_numpy(),
    )

    initial_weights = np.array([seed_lexicon.weights.get(term, 0.0) for term in terms])
    is_seed = terms.isin(list(seed_lexicon.weights))
    weights = initial_weights
    bias = seed_lexicon.bias
    first_moment = 0
    second_moment = 0
    for step in range(steps):
        scores = _logistic(
            bias + np.bincount(example_idx, weights[term_idx] * values, len(labels))
        )
        errors = labels - scores
        grad = np.bincount(term_idx, errors[example_idx] * values) - np.where(
            is_seed, l2_penalty * (weights - initial_weights), l1_penalty
        )
        first_moment = 0.8 * first_moment + 0.2 * grad
        second_moment = 0.95 * second_moment + 0.05 * grad**2
        weights = np.maximum(
            0,
            weights
            + learning_rate
            * (1 - step / steps)
            * first_moment
            / (np.sqrt(second_moment) + 0.1),
        )
        bias_grad = errors.sum() - l2_penalty * (bias - seed_lexicon.bias)
        bias = min(
            _MAX_BIAS,
            bias + np.clip(bias_grad / (scores @ (1 - scores) + 1), -0.5, 0.5),
        )
    learned_weights = pd.Series(weights.round(3), terms)[is_seed | (weights > 0.05)]
    return replace(
        seed_lexicon,
        weights={**seed_lexicon.weights, **learned_weights.to_dict()},
        bias=round(float(bias), 3),
    )


def fit(
    docs: DataFrame,
    labels: DataFrame,
    seed_lexicon: Lexicon = SEED_LEXICON,
    max_examples: int = 10_000,
    max_terms: int = 1000,
) -> Lexicon:
    """Extend and reweight `seed_lexicon` using the documents labeled in `labels` (`doc_id`, `toxic` 0 or 1).

    Samples at most `max_examples` labels by hash and evaluates at most `max_terms` new terms. These limits bound
    all broadcast and collected data. Texts are deduplicated and labeled toxic if any duplicate is. If no example
    contains a seed or candidate term, `seed_lexicon` is returned unchanged.
    """
    valid_labels = labels.selectExpr("doc_id", "int(toxic) = 1 AS toxic").dropna()
    labeled_docs = docs.select("doc_id", "text").join(
        F.broadcast(deterministic_sample(valid_labels, max_examples, "doc_id")),
        "doc_id",
    )
    examples = materialize(
        labeled_docs.groupBy("text").agg(
            *aliased_columns(toxic="max(toxic)", example="xxhash64(text)")
        )
    )
    class_counts = Counter(dict(examples.groupBy("toxic").count().collect()))
    term_hits = _count_term_hits(examples, seed_lexicon)
    selected_hits = term_hits.where(
        F.col("term").isin(
            *seed_lexicon.weights,
            *_select_candidate_terms(term_hits, class_counts, max_terms),
        )
    )
    features_pdf = (
        selected_hits.selectExpr("term", "example", "toxic", "hits * factor AS value")
        .toArrow()
        .to_pandas()
    )
    return (
        seed_lexicon
        if features_pdf.empty
        else _fit_weights(
            features_pdf.sort_values(["term", "example"]), class_counts, seed_lexicon
        )
    )
