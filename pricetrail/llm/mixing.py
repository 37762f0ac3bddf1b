"""Sample documents so that their tokens meet target shares by source, language and topic at once.

Iterative proportional fitting (raking) finds one factor per value of each marginal. The product of a
document's factors, capped at 1, is its sampling probability. The contingency table of token counts
is raked on the driver with NumPy if it is small, and otherwise with the same algorithm in Spark.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.arrays import find_run_starts
from pricetrail.llm.corpus import prepare_for_python_workers, text_or_empty, uniform
from pricetrail.llm.terms import count_terms
from pricetrail.session import (
    materialize,
    materialize_with_metric,
    get_shuffle_partitions,
)

_MAX_RAKING_ITERATIONS = 400
_BISECTION_STEPS = 12
_KEYWORD_LETTERS = 5
_SMALL_TABLE_BYTES = 32 << 20
_CONVERGENCE_TOLERANCE = 1e-6

# Clamp the factors, which would otherwise diverge when targets are infeasible.
_MIN_FACTOR, _MAX_FACTOR = 1e-40, 1e40


@dataclass(frozen=True)
class TemperatureTarget:
    """Temperature sampling targets: each natural share raised to the power 1 / `temperature`, then normalized.

    Upweighting is capped at `max_boost`, since one tiny source would otherwise limit the size of the whole mix.
    """

    temperature: float = 2.0
    max_boost: float = 1.5

    def of(self, shares: np.ndarray) -> np.ndarray:
        """Return the target shares for the natural `shares`."""
        targets = shares ** (1 / self.temperature)
        max_shares = self.max_boost * shares
        for _ in range(_MAX_RAKING_ITERATIONS):
            targets = np.minimum(targets / targets.sum(), max_shares)
        return targets / targets.sum()

    def weight(self, shares_df: DataFrame) -> Column:
        """Return the Spark equivalent of `of`, up to a constant factor, for the `natural` column of `shares_df`."""
        tempered_share = F.col("natural") ** (1 / self.temperature)
        max_share = self.max_boost * F.col("natural")
        scale = 0.0
        while True:
            is_capped = scale * tempered_share >= max_share
            capped_sum, uncapped_sum = shares_df.agg(
                F.sum(F.when(is_capped, max_share)),
                F.sum(F.when(~is_capped, tempered_share)),
            ).first()
            next_scale = (
                (1 - (capped_sum or 0.0)) / uncapped_sum if uncapped_sum else scale
            )
            if next_scale <= scale * (1 + 1e-12):
                return F.least(scale * tempered_share, max_share)
            scale = next_scale


Target = Mapping[str | None, float] | TemperatureTarget
BALANCED_TARGETS = {
    "source": TemperatureTarget(),
    "lang": TemperatureTarget(),
    "topic": TemperatureTarget(),
}


@dataclass(frozen=True)
class Marginal:
    """A column and a lookup table of its `values`, each with a `key`, target `share` and fitted `factor`.

    `busy` lists the skewed keys, which are salted in the factor lookup to spread their documents across tasks.
    """

    column: str
    values: DataFrame
    busy: tuple[str, ...] = ()

    def factor(self) -> Column:
        """Look up the factor for each row's value, defaulting to 0."""
        key = _null_safe_key(F.col(self.column).outer())
        lookup_df = self.values.select(
            F.col("key").alias("margin_key"), F.col("factor").alias("margin_factor")
        )
        join_condition = F.col("margin_key") == key
        if self.busy:
            n_salts = get_shuffle_partitions(lookup_df.sparkSession)
            max_salt = F.when(
                F.col("margin_key").isin(*self.busy), n_salts - 1
            ).otherwise(0)
            lookup_df = lookup_df.withColumn(
                "margin_salt", F.explode(F.sequence(F.lit(0), max_salt))
            )
            salt = F.when(
                key.isin(*self.busy),
                F.pmod(F.hash(F.col("doc_id").outer()), F.lit(n_salts)),
            ).otherwise(0)
            join_condition &= F.col("margin_salt") == salt
        return F.coalesce(
            lookup_df.filter(join_condition).select(F.max("margin_factor")).scalar(),
            F.lit(0.0),
        )


@dataclass(frozen=True)
class Mix:
    """A data mix defined by its fitted marginals.

    `tokens` is the expected token count of the sample, and `error` is the maximum relative deviation from a target.
    """

    margins: tuple[Marginal, ...]
    tokens: float
    error: float

    def probability(self) -> Column:
        """Return each document's sampling probability."""
        return F.least(
            math.prod(
                (marginal.factor() for marginal in self.margins), start=F.lit(1.0)
            ),
            F.lit(1.0),
        )

    def selects(self, seed: int = 0) -> Column:
        """Return whether each document is sampled.

        The draw depends on `doc_id` and `text`, so duplicate rows are kept or dropped together.
        """
        return uniform("doc_id", "text", seed=seed) < self.probability()


def fit_mix(
    docs: DataFrame,
    targets: Mapping[str, Target],
    token_budget: float | None = None,
    tolerance: float = 0.005,
) -> Mix:
    """Fit a mix by raking the `n_tokens` of all `docs` to `targets`, which is keyed by column name.

    A target is a `TemperatureTarget` or a mapping from value to weight. Values without a weight are
    dropped, and weights of values without tokens are ignored. Null is treated as a regular value. With
    a `TemperatureTarget`, every value with tokens gets its own target and factor, however rare it is;
    values without tokens are dropped.

    Sampling is without replacement. Without a `token_budget`, the result is the largest mix that meets
    the targets within `tolerance`. Infeasible targets or budgets are reflected in its `error`. Null or
    negative token counts are treated as 0, and a corpus with no tokens is kept in full.
    """
    key_cols = [f"key_{i}" for i in range(len(targets))]
    cells_df = docs.groupBy(
        *(
            _null_safe_key(F.col(column)).alias(key)
            for column, key in zip(targets, key_cols)
        )
    ).agg(
        F.sum(F.greatest("n_tokens", F.lit(0))).cast("double").alias("tokens"),
        F.count("*").alias("n_docs"),
    )
    cell_bytes = sum((F.octet_length(key) + 16 for key in key_cols), F.lit(8))
    totals = F.array(
        *(
            F.zeroifnull(F.sum(metric)).cast("double")
            for metric in ("tokens", "n_docs", cell_bytes)
        )
    )
    cells_df, (total_tokens, n_docs, table_bytes) = materialize_with_metric(
        cells_df, "mix-cells", totals
    )
    if not total_tokens or not targets:
        return Mix((), total_tokens, 0.0)

    targets_by_key = {
        key: _validate_and_key_target(target)
        for key, target in zip(key_cols, targets.values())
    }
    # Filter first, so cells excluded by one marginal cannot inflate another's targets beyond the remaining tokens.
    eligible_df = cells_df.filter(F.col("tokens") > 0).drop("n_docs")
    for key, target in targets_by_key.items():
        if not isinstance(target, TemperatureTarget):
            eligible_df = eligible_df.filter(
                F.col(key).isin(
                    [value for value, weight in target.items() if weight > 0]
                )
            )
    is_small = table_bytes <= _SMALL_TABLE_BYTES
    table = (_LocalTable if is_small else _SparkTable).of(eligible_df, targets_by_key)
    factor_tables, expected_tokens, error = table.rake(
        _find_max_token_budget(table, tolerance)
        if token_budget is None
        else token_budget
    )
    marginals = (
        (
            Marginal(
                column, F.broadcast(docs.sparkSession.createDataFrame(factor_table))
            )
            if is_small
            else Marginal(
                column, factor_table, _find_skewed_keys(cells_df, key, n_docs)
            )
        )
        for column, key, factor_table in zip(targets, key_cols, factor_tables)
    )
    return Mix(tuple(marginals), expected_tokens, error)


def with_tokens_and_topic(docs: DataFrame, n_topics: int = 8) -> DataFrame:
    """Add the columns needed for mixing: `n_tokens` (a word count) and a heuristic `topic`.

    The topic is a hash bucket of the text's keyword: its most frequent word of five or more letters,
    with ties broken by the lowest hash. It is null if there is no such word.
    """

    @F.arrow_udf("n_tokens long, topic long")
    def profile_texts(texts: pa.Array) -> pa.Array:
        token_counts = [np.zeros(0, np.int64)]
        topics = [np.zeros(0, np.int64)]
        for counts in count_terms(texts, _KEYWORD_LETTERS):
            max_occurrences = np.zeros(len(counts.total), np.int64)
            np.maximum.at(max_occurrences, counts.row, counts.occurrences)
            candidate_indices = np.flatnonzero(
                counts.occurrences == max_occurrences[counts.row]
            )
            keyword_indices = candidate_indices[
                find_run_starts(counts.row[candidate_indices])
            ]
            token_counts.append(counts.total)
            topics.append(np.full(len(counts.total), -1))
            topics[-1][counts.row[keyword_indices]] = (
                counts.term[keyword_indices] % n_topics
            )
        topic_ids = np.concatenate(topics)
        columns = [
            np.concatenate(token_counts),
            pa.array(topic_ids, mask=topic_ids < 0),
        ]
        return pa.StructArray.from_arrays(columns, ["n_tokens", "topic"])

    profile = profile_texts(text_or_empty().cast("binary"))
    return prepare_for_python_workers(docs).withColumns(
        {"n_tokens": profile["n_tokens"], "topic": profile["topic"]}
    )


def _null_safe_key(value: Column) -> Column:
    """Encode `value` as a non-null string join key, so that nulls match like any other value."""
    return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit(""))


def _validate_and_key_target(target: Target) -> Target:
    """Validate any explicit weights in `target` and re-key them to match `_null_safe_key`."""
    if isinstance(target, TemperatureTarget):
        return target
    if not all(math.isfinite(weight) and weight >= 0 for weight in target.values()):
        raise ValueError("Target weights must be finite and not negative")
    return {
        "" if value is None else f"={value}": float(weight)
        for value, weight in target.items()
    }


def _find_skewed_keys(cells_df: DataFrame, key: str, n_docs: float) -> tuple[str, ...]:
    """Return the keys whose documents would fill more than a quarter of an average shuffle partition.

    The result is bounded: there are fewer than four such keys per partition.
    """
    doc_counts_df = cells_df.groupBy(key).agg(F.sum("n_docs").alias("n_docs"))
    skewed_df = doc_counts_df.filter(
        F.col("n_docs") > n_docs / (4 * get_shuffle_partitions(cells_df.sparkSession))
    )
    return tuple(value for value, _ in skewed_df.collect())


def _find_max_token_budget(
    table: "_LocalTable | _SparkTable", tolerance: float
) -> float:
    """Binary search for the largest token budget whose error is within `tolerance` of the baseline.

    The baseline is the error of a mix small enough that no sampling probability is capped.
    """
    high = table.most_tokens()
    low = high / 2**_BISECTION_STEPS
    max_error = table.rake(low)[2] + tolerance
    if table.rake(high)[2] <= max_error:
        return high
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (
            (middle, high) if table.rake(middle)[2] <= max_error else (low, middle)
        )
    return low


@dataclass(frozen=True)
class _LocalTable:
    """A contingency table held on the driver.

    `tokens` has one count per observed combination of values (a cell). For each marginal, `codes`
    maps every cell to an index into that marginal's `keys` and target `shares`.
    """

    codes: Sequence[np.ndarray]
    tokens: np.ndarray
    keys: Sequence[pa.Array]
    shares: Sequence[np.ndarray]

    @classmethod
    def of(cls, cells_df: DataFrame, targets: Mapping[str, Target]) -> "_LocalTable":
        """Collect `cells_df` to the driver and compute each value's target share."""
        cells = cells_df.toArrow().sort_by([(key, "ascending") for key in targets])
        tokens = cells["tokens"].to_numpy()
        codes = []
        keys = []
        shares = []
        for key, target in targets.items():
            encoded = cells[key].combine_chunks().dictionary_encode()
            codes.append(encoded.indices.to_numpy().astype(np.intp))
            keys.append(encoded.dictionary)
            if isinstance(target, TemperatureTarget):
                shares.append(target.of(np.bincount(codes[-1], tokens) / tokens.sum()))
            else:
                weights = np.array([target[value] for value in keys[-1].to_pylist()])
                shares.append(weights / weights.sum())
        return cls(codes, tokens, keys, shares)

    def most_tokens(self) -> float:
        """Return the largest budget at which no value's target exceeds its available tokens."""
        marginal_totals = (
            np.bincount(code, self.tokens, len(share))
            for code, share in zip(self.codes, self.shares)
        )
        return min(
            (available_tokens[share > 0] / share[share > 0]).min(
                initial=self.tokens.sum()
            )
            for available_tokens, share in zip(marginal_totals, self.shares)
        )

    def rake(self, token_budget: float) -> tuple[list[pa.Table], float, float]:
        """Run iterative proportional fitting and return the factor tables, expected token count and error."""
        factors = [(share > 0).astype(float) for share in self.shares]
        for _ in range(_MAX_RAKING_ITERATIONS):
            error = 0.0
            for factor, code, share in zip(factors, self.codes, self.shares):
                expected_tokens = np.bincount(code, self._kept(factors), len(share))
                target_tokens = token_budget * share
                ratio = np.divide(
                    expected_tokens,
                    target_tokens,
                    out=np.ones(len(share)),
                    where=target_tokens > 0,
                )
                factor[:] = np.clip(
                    factor / np.where(ratio > 0, ratio, 1), _MIN_FACTOR, _MAX_FACTOR
                ) * (target_tokens > 0)
                error = np.abs(ratio - 1).max(initial=error)
            if error < _CONVERGENCE_TOLERANCE:
                break
        factor_tables = [
            pa.table(list(columns), ["key", "share", "factor"])
            for columns in zip(self.keys, self.shares, factors)
        ]
        return factor_tables, float(self._kept(factors).sum()), float(error)

    def _kept(self, factors: list[np.ndarray]) -> np.ndarray:
        return self.tokens * np.minimum(
            math.prod(factor[code] for factor, code in zip(factors, self.codes)), 1
        )


@dataclass(frozen=True)
class _SparkTable:
    """The distributed equivalent of `_LocalTable`, for contingency tables of any size.

    `total` is the token count across all `cells`, and `values` maps each key column to its marginal table.
    """

    cells: DataFrame
    total: float
    values: Mapping[str, DataFrame]

    @classmethod
    def of(cls, cells_df: DataFrame, targets: Mapping[str, Target]) -> "_SparkTable":
        """Compute the available tokens (`supply`) and target `share` of each value in `cells_df`."""
        total_tokens = cells_df.agg(F.sum("tokens")).first()[0] or 0.0
        marginals = {}
        for key, target in targets.items():
            marginal_df = cells_df.groupBy(F.col(key).alias("key")).agg(
                F.sum("tokens").alias("supply")
            )
            if isinstance(target, TemperatureTarget):
                marginal_df = materialize(
                    marginal_df.withColumn("natural", F.col("supply") / total_tokens),
                    "mix-values",
                )
                marginal_df = marginal_df.withColumn(
                    "weight", target.weight(marginal_df)
                )
            else:
                weights_df = cells_df.sparkSession.createDataFrame(
                    [*target.items()], "key string, weight double"
                )
                marginal_df = marginal_df.join(weights_df, "key")
            marginal_df, total_weight = materialize_with_metric(
                marginal_df, "mix-targets", F.sum("weight")
            )
            marginals[key] = marginal_df.select(
                "key",
                "supply",
                (F.col("weight") / (total_weight or 1.0)).alias("share"),
            )
        return cls(cells_df, total_tokens, marginals)

    def most_tokens(self) -> float:
        """Return the largest budget at which no value's target exceeds its available tokens."""
        max_budget = F.least(F.min(F.try_divide("supply", "share")), F.lit(self.total))
        return min(
            marginal_df.agg(max_budget).first()[0]
            for marginal_df in self.values.values()
        )

    def rake(self, token_budget: float) -> tuple[list[DataFrame], float, float]:
        """Run iterative proportional fitting and return the factor tables, expected token count and error."""
        initial_factor = (F.col("share") > 0).cast("double").alias("factor")
        factors = {
            key: marginal_df.select("key", "share", initial_factor)
            for key, marginal_df in self.values.items()
        }
        target_tokens = F.col("share") * float(token_budget)
        ratio = F.when(target_tokens > 0, F.col("reached") / target_tokens).otherwise(
            1.0
        )
        scaled_factor = F.col("factor") / F.when(ratio > 0, ratio).otherwise(1.0)
        factor = F.when(
            target_tokens > 0,
            F.least(F.greatest(scaled_factor, F.lit(_MIN_FACTOR)), F.lit(_MAX_FACTOR)),
        ).otherwise(0.0)
        for _ in range(_MAX_RAKING_ITERATIONS):
            error = 0.0
            for key in self.values:
                expected_df = (
                    self._kept(factors)
                    .groupBy(F.col(key).alias("key"))
                    .agg(F.sum("kept").alias("reached"))
                )
                factor_df = (
                    factors[key]
                    .join(expected_df, "key")
                    .select("key", "share", factor.alias("factor"), ratio.alias("met"))
                )
                factor_df, marginal_error = materialize_with_metric(
                    factor_df, "mix-factors", F.max(F.abs(F.col("met") - 1))
                )
                factors[key], error = factor_df.drop("met"), max(
                    error, marginal_error or 0.0
                )
            if error < _CONVERGENCE_TOLERANCE:
                break
        return (
            list(factors.values()),
            self._kept(factors).agg(F.sum("kept")).first()[0] or 0.0,
            error,
        )

    def _kept(self, factors: Mapping[str, DataFrame]) -> DataFrame:
        cells_df = self.cells
        for key, factor_df in factors.items():
            cells_df = cells_df.join(
                factor_df.select("key", "factor").toDF(key, f"factor_{key}"), key
            )
        probability = F.least(
            math.prod(F.col(f"factor_{key}") for key in factors), F.lit(1.0)
        )
        return cells_df.withColumn("kept", F.col("tokens") * probability)
