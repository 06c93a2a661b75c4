"""Language identification with one interpolated Kneser-Ney character model per language.

Spark counts the character n-grams in the training texts and derives the continuation counts. The n-grams are stored
in sorted hash arrays for in-memory lookup in each task. A text is assigned the language with the lowest cross-entropy
(bits per character), and is rejected if that value is higher than for nearly all of the language's own texts.

N-grams are never pruned. If the models are too large for a task, only the frequent contexts are kept in memory, and
the remaining n-grams are scored by joining against the full table. Both paths produce the same result.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billsieve.functions.sql import aliased_columns, union_by_name
from billsieve.llm.batches import (
    HASH_FACTOR,
    SPACE,
    map_texts,
    lookup_indices,
    normalize_words,
    iter_slices,
    sanitized_text,
)
from billsieve.llm.corpus import unique_column_name, stored
from billsieve.operators.skew import (
    broadcast_if_small,
    prevent_broadcast,
    adaptive_skew_join,
)
from billsieve.storage import materialize

UNDETERMINED = "und"

_SLICE_BYTES = 2**21
# Unigrams back off to a uniform distribution over this many characters.
_ALPHABET_SIZE = 2**16
_MIN_BACKOFF = float(np.finfo(float).eps)
# Above this length, entropy within a language varies more with topic than with sampling noise.
_STEADY_LENGTH = 1000
_INVERSE_TEMPERATURES = [2.0**power for power in range(-3, 4)]


def _is_word_char(character: str) -> bool:
    return unicodedata.category(character)[0] in "LM"


def _hashes(grams: np.ndarray) -> np.ndarray:
    """Hash each row of code points."""
    hashes = np.ones(len(grams), np.uint64)
    for column in grams.T:
        hashes *= HASH_FACTOR
        hashes += column
    return hashes


class _Grams(NamedTuple):
    """Dictionary-encoded n-grams of a batch of texts. `sequence` maps each position to an index into `distinct`."""

    distinct: np.ndarray
    sequence: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: list[str], order: int) -> "_Grams":
        code_points, bounds = normalize_words(texts, _is_word_char, lead=order)
        windows = np.lib.stride_tricks.sliding_window_view(code_points, order)
        sequence, hashes = pd.factorize(_hashes(windows), size_hint=2**16)
        positions = np.empty(len(hashes), np.intp)
        positions[sequence] = np.arange(len(sequence))
        return cls(windows[positions], sequence, bounds[:-1], np.diff(bounds) - order)

    @property
    def is_text(self) -> np.ndarray:
        """Mask of the distinct n-grams that end inside a text rather than in the padding between texts."""
        return (self.distinct[:, -2:] != SPACE).any(axis=1)

    def spelled(self, selection: np.ndarray) -> pa.StringArray:
        """Decode the selected distinct n-grams to strings."""
        return pa.array(
            self.distinct[selection]
            .view(f"<U{self.distinct.shape[1]}")
            .ravel()
            .tolist(),
            pa.string(),
        )

    def counted(self, mask: np.ndarray) -> pa.MapArray:
        """Return per-text counts of the distinct n-grams selected by `mask`."""
        positions = np.flatnonzero(mask.take(self.sequence))
        text_indices = np.searchsorted(self.starts, positions, "right") - 1
        pairs, counts = np.unique(
            text_indices * len(self.distinct) + self.sequence[positions],
            return_counts=True,
        )
        text_indices, gram_indices = np.divmod(pairs, len(self.distinct))
        bounds = np.searchsorted(text_indices, np.arange(len(self.starts) + 1))
        return pa.MapArray.from_arrays(bounds, self.spelled(gram_indices), counts)


class HashArray(NamedTuple):
    """Numeric lookup table keyed by sorted hashes. The last value is the default for missing keys."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, values: pd.Series, default: float) -> "HashArray":
        values = values.sort_index()
        return cls(
            values.index.to_numpy(np.uint64), np.append(values.to_numpy(), default)
        )

    def get(self, keys: np.ndarray) -> np.ndarray:
        return self.values[lookup_indices(self.hashes, keys)]


class CharacterModel(NamedTuple):
    """P(character | context) = share(context + character) + backoff(context) * P(character | shorter context)."""

    shares: HashArray
    backoffs: HashArray

    @classmethod
    def of(cls, grams: pd.DataFrame) -> "CharacterModel":
        """Build a model from each `gram`'s discounted `share`. A context's leftover mass is its backoff weight."""
        grams = grams.sort_values("gram")
        gram_hashes, context_hashes = np.empty((2, len(grams)), np.uint64)
        for size, rows in grams.groupby("size").indices.items():
            code_points = (
                grams["gram"]
                .iloc[rows]
                .to_numpy(f"<U{size}")
                .view("<u4")
                .reshape(-1, size)
            )
            gram_hashes[rows], context_hashes[rows] = _hashes(code_points), _hashes(
                code_points[:, :-1]
            )
        shares = pd.Series(grams["share"].to_numpy(), gram_hashes)
        backoffs = (1 - shares.groupby(context_hashes).sum()).clip(lower=_MIN_BACKOFF)
        return cls(HashArray.of(shares, 0), HashArray.of(backoffs, 1))


@dataclass(frozen=True)
class LanguageModels:
    """Per-language character models and their calibration parameters.

    `table` is the full n-gram table if `models` cover only the frequent contexts, and None if they are complete.
    `usual_entropy` is each language's mean cross-entropy on held-out texts, `tolerance` is the rejection threshold
    on excess entropy, and `sharpness` is the inverse temperature of the softmax over languages.
    """

    order: int
    models: dict[str, CharacterModel]
    table: DataFrame | None = None
    usual_entropy: dict[str, float] = field(default_factory=dict)
    tolerance: float = float("inf")
    sharpness: float = 1.0

    def chances(self, grams: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, for each language, the probability of each n-gram's last character given its context."""
        suffixes = [grams[:, -size:] for size in range(1, self.order + 1)]
        unique_grams = [
            np.unique(_hashes(suffix), return_inverse=True) for suffix in suffixes
        ]
        unique_contexts = [
            np.unique(_hashes(suffix[:, :-1]), return_inverse=True)
            for suffix in suffixes
        ]
        for model in self.models.values():
            probs = 1 / _ALPHABET_SIZE
            for (gram_keys, gram_idx), (context_keys, context_idx) in zip(
                unique_grams, unique_contexts, strict=True
            ):
                probs = (
                    model.shares.get(gram_keys)[gram_idx]
                    + model.backoffs.get(context_keys)[context_idx] * probs
                )
            yield probs

    def holds(self, grams: np.ndarray) -> np.ndarray:
        """Return whether each n-gram's context is in memory. If it is, so are its suffixes, for every language."""
        context_keys, context_idx = np.unique(
            _hashes(grams[:, :-1]), return_inverse=True
        )
        found = [
            lookup_indices(model.backoffs.hashes, context_keys) >= 0
            for model in self.models.values()
        ]
        return np.any(found, axis=0)[context_idx]

    def _measure_in_tasks(self) -> Column:
        """Score texts like `measure`, using only the in-memory models. Unscored n-grams are counted in `rare`."""
        in_memory = replace(self, table=None)
        is_complete = self.table is None

        def compute_cross_entropies(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                texts = batch.to_pylist()
                grams = _Grams.of(texts, in_memory.order)
                is_scored = grams.is_text & (
                    is_complete or in_memory.holds(grams.distinct)
                )
                bits = np.empty((len(texts), len(in_memory.models)))
                for lang_idx, probs in enumerate(in_memory.chances(grams.distinct)):
                    surprisals = -np.log2(probs) * is_scored
                    bits[:, lang_idx] = np.add.reduceat(
                        surprisals.take(grams.sequence), grams.starts
                    )
                entropies = np.round(
                    bits / np.maximum(grams.lengths, 1)[:, None], 9
                ).tolist()
                lengths = grams.lengths * [
                    any(map(str.isalpha, text)) for text in texts
                ]
                rare_counts = grams.counted(grams.is_text & ~is_scored)
                fields = [
                    pa.array(entropies, pa.list_(pa.float64())),
                    pa.array(lengths),
                    rare_counts,
                ]
                yield pa.StructArray.from_arrays(
                    fields, ["entropies", "length", "rare"]
                )

        return_schema = (
            "entropies array<double>, length bigint, rare map<string, bigint>"
        )
        return map_texts(compute_cross_entropies, return_schema, _SLICE_BYTES)

    def _chances_by_join(self, grams: DataFrame) -> DataFrame:
        """Compute each `gram`'s per-language probabilities (`chances`) by joining against the full table."""

        def collect_by_language(df: DataFrame, key: str, value: str) -> DataFrame:
            return df.groupBy(key).agg(
                F.map_from_entries(F.collect_list(F.struct("lang", value))).alias(value)
            )

        def interpolate(lang: Column, lower_order_prob: Column) -> Column:
            share = F.try_element_at("share", lang)
            backoff = F.try_element_at("backoff", lang)
            return (
                F.coalesce(share, F.lit(0.0))
                + F.coalesce(backoff, F.lit(1.0)) * lower_order_prob
            )

        grams = grams.withColumn(
            "chances", F.lit([1 / _ALPHABET_SIZE] * len(self.models))
        )
        backoff_agg = aliased_columns(
            backoff=f"greatest(1 - sum(share), {_MIN_BACKOFF})"
        )
        for size in range(1, self.order + 1):
            level = self.table.where(F.col("size") == size).withColumnRenamed(
                "gram", "ending"
            )
            shares = collect_by_language(level, "ending", "share")
            backoffs = collect_by_language(
                level.groupBy("context", "lang").agg(*backoff_agg), "context", "backoff"
            )
            keyed = grams.select(
                "*",
                *aliased_columns(
                    ending=f"right(gram, {size})", context=f"left(ending, {size - 1})"
                ),
            )
            joined = adaptive_skew_join(
                adaptive_skew_join(keyed, shares, ["ending"], "left"),
                backoffs,
                ["context"],
                "left",
            )
            grams = joined.select(
                "gram",
                F.zip_with(F.lit(list(self.models)), "chances", interpolate).alias(
                    "chances"
                ),
            )
        return grams

    def measure(self, docs: DataFrame, output_col: str) -> DataFrame:
        """Add a struct column with the per-language `entropies` of `text`, in bits per character, and its `length`.

        Texts with no letters have length 0.
        """
        if self.table is None:
            return docs.withColumn(output_col, self._measure_in_tasks())
        digest = F.unhex(F.sha2(sanitized_text(), 256))
        join_key = unique_column_name(docs, "digest")
        partial_scores = docs.select(
            digest.alias("digest"), self._measure_in_tasks().alias("begun")
        )
        texts = stored(
            partial_scores.dropDuplicates(["digest"]).select("digest", "begun.*")
        )
        rare = texts.selectExpr("digest", "explode(rare) AS (gram, n)")
        rare = adaptive_skew_join(
            prevent_broadcast(rare),
            self._chances_by_join(rare.select("gram").distinct()),
            ["gram"],
        )
        bits_sql = ", ".join(
            f"-sum(n * log2(chances[{lang_idx}]))"
            for lang_idx in range(len(self.models))
        )
        rare_bits = rare.groupBy("digest").agg(
            *aliased_columns(bits=f"array({bits_sql})")
        )
        total_sql = "round(begun + more / greatest(length, 1), 9)"
        entropies_sql = (
            f"nvl(zip_with(entropies, bits, (begun, more) -> {total_sql}), entropies)"
        )
        scores = texts.join(rare_bits, "digest", "left").selectExpr(
            "digest", f"struct({entropies_sql} AS entropies, length)"
        )
        return (
            docs.withColumn(join_key, digest)
            .join(materialize(scores).toDF(join_key, output_col), join_key, "left")
            .drop(join_key)
        )


def _count_ngrams(examples: DataFrame, order: int) -> DataFrame:
    """Count each `gram` per `lang` as `n`. Rows with `trial` set exclude held-out texts; the rest cover all texts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = (
                batch.select(["lang", "aside"])
                .to_pandas()
                .groupby(["lang", "aside"])
                .indices
            )
            for rows in groups.values():
                texts = pc.take(batch["text"], rows)
                for text_slice in iter_slices(texts, _SLICE_BYTES):
                    grams = _Grams.of(texts[text_slice].to_pylist(), order)
                    counts = pa.array(np.bincount(grams.sequence)[grams.is_text])
                    group = batch.select(["lang", "aside"]).take(
                        np.full(len(counts), rows[0])
                    )
                    yield group.append_column(
                        "gram", grams.spelled(grams.is_text)
                    ).append_column("n", counts)

    return (
        examples.mapInArrow(
            count_partition, "lang string, aside boolean, gram string, n bigint"
        )
        .groupBy("lang", "gram")
        .agg(*aliased_columns(everywhere="sum(n)", in_trial="sum(IF(aside, 0, n))"))
        .selectExpr(
            "lang", "gram", "stack(2, false, everywhere, true, in_trial) AS (trial, n)"
        )
        .where("n > 0")
    )


def _estimate_kneser_ney(counts: DataFrame, order: int) -> DataFrame:
    """Compute Kneser-Ney estimates for n-grams of every size up to `order`.

    `magnitude` is a context's log-scaled frequency across all languages, so it is never lower for its suffixes.
    """
    levels = [counts.withColumn("uses", F.col("n"))]
    continuation_aggs = aliased_columns(n="count(*)", uses="sum(uses)")
    for _ in range(order - 1):
        levels.append(
            levels[-1]
            .groupBy("trial", "lang", *aliased_columns(gram="substr(gram, 2)"))
            .agg(*continuation_aggs)
        )
    totals = aliased_columns(
        magnitude="floor(4 * log2(sum(uses) OVER (PARTITION BY trial, context)))",
        total="sum(n) OVER (PARTITION BY trial, context, lang)",
    )
    grams = union_by_name(*levels).select(
        "*",
        *aliased_columns(size="length(gram)", context="left(gram, length(gram) - 1)"),
    )
    grams = materialize(grams.select("*", *totals))
    level_keys = ["trial", "lang", "size"]
    discount = aliased_columns(
        discount="(count_if(n = 1) + 1) / (count_if(n = 1) + 2 * count_if(n = 2) + 2)"
    )
    discounted = grams.join(
        broadcast_if_small(grams.groupBy(*level_keys).agg(*discount)), level_keys
    )
    return discounted.select(
        *level_keys,
        "gram",
        "context",
        "magnitude",
        *aliased_columns(share="(n - discount) / total"),
    )


def _build_models(estimates: DataFrame, order: int, max_grams: int) -> LanguageModels:
    """Build in-memory models from the most frequent contexts, collecting at most `max_grams` n-grams."""
    per_magnitude = estimates.groupBy("magnitude").agg(
        *aliased_columns(grams="count(*)", langs="collect_set(lang)")
    )
    histogram = sorted(per_magnitude.collect(), reverse=True)
    cumulative = accumulate(row.grams for row in histogram)
    cutoff = next(
        (
            row.magnitude
            for row, total in zip(histogram, cumulative, strict=True)
            if total > max_grams
        ),
        -1,
    )
    frequent = (
        estimates.where(F.col("magnitude") > cutoff)
        .select("lang", "size", "gram", "share")
        .toArrow()
        .to_pandas()
    )
    langs = sorted({lang for row in histogram for lang in row.langs})
    models = {
        lang: CharacterModel.of(frequent[frequent["lang"] == lang]) for lang in langs
    }
    return LanguageModels(order, models, None if cutoff < 0 else estimates)


def _posterior(scores: Column, entropy: Column, inverse_temperature: float) -> Column:
    """Return the posterior probability of the language with the given `entropy`, as a softmax over all languages."""
    scale = inverse_temperature * F.sqrt(scores["length"])
    min_entropy = F.array_min(scores["entropies"])
    total = F.aggregate(
        scores["entropies"],
        F.lit(0.0),
        lambda acc, x: acc + F.exp(scale * (min_entropy - x)),
    )
    return F.exp(scale * (min_entropy - entropy)) / total


def _excess_entropy(
    scores: Column, entropy: Column, lang: Column, mean_entropy: dict[str, float]
) -> Column:
    """Return the excess of `entropy` over the language's mean, scaled to be more lenient for short texts."""
    baseline = F.map_from_arrays(
        F.lit(list(mean_entropy)), F.lit(list(mean_entropy.values()))
    )
    baseline = F.try_element_at(baseline.cast("map<string, double>"), lang)
    return (entropy - baseline) * F.sqrt(
        F.least(scores["length"], F.lit(_STEADY_LENGTH))
    )


def _calibrate_models(
    models: LanguageModels,
    trial: LanguageModels,
    holdout: DataFrame,
    reject_rate: float,
) -> LanguageModels:
    """Return `models` with calibration parameters fitted by evaluating the `trial` models on held-out texts."""
    if not trial.models:
        return models
    scores = F.col("measured")
    label_entropy = F.col("own")
    lang = F.col("lang")
    scored = materialize(
        trial.measure(holdout.where(lang.isin(*trial.models)), "measured").select(
            "lang", "measured"
        )
    )
    lang_position = F.array_position(F.lit(list(trial.models)), lang).cast("int")
    scored = scored.where(scores["length"] > 0).withColumn(
        "own", F.element_at(scores["entropies"], lang_position)
    )
    mean_entropy = dict(scored.groupBy("lang").agg(F.round(F.avg("own"), 6)).collect())
    if not mean_entropy:
        return models
    losses = [
        F.avg(-F.log(_posterior(scores, label_entropy, candidate) + 1e-6))
        for candidate in _INVERSE_TEMPERATURES
    ]
    # Round to limit the number of distinct values the exact percentile keeps in memory.
    excess = (
        F.ceil(_excess_entropy(scores, label_entropy, lang, mean_entropy) * 10) / 10
    )
    tolerance, *losses = scored.agg(
        F.percentile(excess, 1 - reject_rate), *losses
    ).first()
    inverse_temperature = _INVERSE_TEMPERATURES[np.argmin(np.round(losses, 6))]
    return replace(
        models,
        usual_entropy=mean_entropy,
        tolerance=tolerance,
        sharpness=inverse_temperature,
    )


def fit(
    docs: DataFrame,
    order: int = 4,
    max_grams: int = 1_000_000,
    reject_rate: float = 0.01,
) -> LanguageModels:
    """Train on the full `text` of every row with a non-null `lang`. Rows are not deduplicated.

    At most `max_grams` n-grams are collected and sent to the tasks; this affects the query plan but not the result.
    The models are calibrated to reject about `reject_rate` of a known language's texts: 10% of the texts are held
    out and scored by trial models trained on the rest. If the holdout set is empty, no rejection threshold is set.
    """
    if order < 2:
        raise ValueError("order must be at least 2")
    examples = docs.where("lang IS NOT NULL").select(
        F.col("lang").cast("string"),
        sanitized_text().alias("text"),
        *aliased_columns(aside="pmod(xxhash64(text), 10) = 0"),
    )
    estimates = _estimate_kneser_ney(materialize(_count_ngrams(examples, order)), order)
    models, trial = (
        _build_models(estimates.where(condition), order, max_grams)
        for condition in ("NOT trial", "trial")
    )
    return _calibrate_models(models, trial, examples.where("aside"), reject_rate)


def detect_language(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Predict the most likely language for each row of `docs` from its full text.

    Adds `lang_pred`, its probability `score`, its `cross_entropy` in bits per character, and `rejected`, which flags
    texts that fit even the best language poorly. Ties go to the language that sorts first. Null texts and texts with
    no letters are labeled 'und' and rejected with score 0, as are all texts if no language was trained.
    Long texts are not truncated, so memory use is proportional to text length. Empty input returns no rows.
    """
    scores_col = unique_column_name(docs, "measured")
    scores = F.col(scores_col)
    entropy = F.when(scores["length"] > 0, F.array_min(scores["entropies"]))
    lang_position = F.array_position(scores["entropies"], entropy).cast("int")
    lang = F.try_element_at(
        F.lit(list(models.models)).cast("array<string>"), lang_position
    )
    is_outlier = (
        _excess_entropy(scores, entropy, lang, models.usual_entropy) > models.tolerance
    )
    prediction_cols = {
        "lang_pred": F.coalesce(lang, F.lit(UNDETERMINED)),
        "score": F.when(
            lang.isNotNull(), _posterior(scores, entropy, models.sharpness)
        ).otherwise(0.0),
        "cross_entropy": entropy,
        "rejected": F.coalesce(is_outlier, lang.isNull()),
    }
    return (
        models.measure(docs, scores_col).withColumns(prediction_cols).drop(scores_col)
    )
