"""Fit sampling rates that reweight a corpus to target domain weights, given soft domain assignments.

A document with ``t`` tokens, domain posteriors ``p`` and rate ``r`` is expected to add ``r * t * p`` to the domains'
token totals. The rates minimise the squared error between those totals and the targets, within ``[0, max_rate]``, by
projected gradient descent. Residuals are weighted by the inverse of ``sum(t * p * p')``, so that small domains
converge as fast as large ones.

Each iteration evaluates several candidate steps in one aggregation and keeps the best. The candidates are the gradient
at different step sizes, and the gradient rescaled for only the rates that are not at a bound, which avoids zigzagging
(two-metric projection). The gradient for a document's rate is the dot product of its posteriors and one short vector,
so the list of those vectors determines every rate. No per-document state is stored between steps, and the rates can be
applied to a table without a join.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.hashing import deterministic_uniform
from tidemark.llm.batches import column
from tidemark.session import materialize
from tidemark.storage import unique_name

# A step size of 1 never overshoots, so every iteration makes progress.
_STEP_SIZES = (1, 4, 16, 64, 256)
_DAMPING_FACTORS = (0, 0.001, 0.01, 0.1)
_MIN_IMPROVEMENT = 0.01


@dataclass(frozen=True)
class SamplingRates:
    """Fitted sampling rates, with the target (``wanted``) and ``expected`` token totals for each domain."""

    start: float
    max_rate: float
    steps: tuple[list[float], ...] = ()
    wanted: tuple[float, ...] = ()
    expected: tuple[float, ...] = ()

    def of(self, posteriors: Column) -> Column:
        """Return the sampling rate for the given posteriors, or the initial rate if they are null."""
        steps = F.lit(list(self.steps)).cast("array<array<double>>")
        return F.aggregate(
            steps,
            F.lit(self.start),
            lambda rate, step: self.stepped(rate, posteriors, step),
        )

    def stepped(self, rate: Column, posteriors: Column, step: Column) -> Column:
        """Apply one gradient step to ``rate`` and clip the result to ``[0, max_rate]``."""
        return F.least(
            F.greatest(rate - _dot(posteriors, step), F.lit(0.0)), F.lit(self.max_rate)
        )


def fit_sampling_rates(
    docs: DataFrame,
    domains: Sequence[str],
    targets: Mapping[str, float],
    tokens: str = "n_words",
    posteriors: str = "posteriors",
    total_tokens: float | None = None,
    max_rate: float = 4.0,
    tolerance: float = 1e-3,
    max_steps: int = 30,
) -> SamplingRates:
    """Fit sampling rates on all rows. Each ``posteriors`` array must be in the same order as ``domains``.

    ``targets`` are relative weights. Domains without a target get weight 0, and the weight of a domain with no tokens
    is redistributed to the others. ``total_tokens`` defaults to the corpus size, or less if a domain would be exhausted
    at ``max_rate``. Fitting stops when every total is within ``tolerance * total_tokens`` of its target, or the loss
    stops improving; infeasible targets get the closest feasible totals. Rows with a null or zero token count, or null
    posteriors, are ignored, and duplicate rows each count. If no targeted domain has tokens, as in an empty table,
    there is nothing to fit and every rate is ``min(1, max_rate)``.
    """
    if (
        not 0 < max_rate < np.inf
        or min(targets.values(), default=0) < 0
        or not any(targets.values())
    ):
        raise ValueError(
            "max_rate must be positive and finite, some target positive, and no target negative"
        )
    max_rate = float(max_rate)
    df = docs.select(
        column(tokens).cast("double").alias("tokens"),
        column(posteriors).alias("posteriors"),
    )
    df = materialize(df.filter("tokens > 0 AND posteriors IS NOT NULL"))
    overlap = _compute_domain_totals(
        df, F.col("posteriors"), len(domains), len(domains)
    )
    domain_tokens = overlap.sum(axis=0)
    weights = np.array([targets.get(domain, 0.0) for domain in domains]) * (
        domain_tokens > 0
    )
    if not weights.any():
        return SamplingRates(min(1.0, max_rate), max_rate)
    weights = weights / weights.sum()
    if total_tokens is None:
        total_tokens = min(
            domain_tokens.sum(),
            *(max_rate * domain_tokens[weights > 0] / weights[weights > 0]),
        )
    target_totals = total_tokens * weights
    metric = _pseudo_inverse(overlap)

    def loss(totals: np.ndarray) -> float:
        return (totals - target_totals) @ metric @ (totals - target_totals)

    rates = SamplingRates(
        float(min(total_tokens / domain_tokens.sum(), max_rate)), max_rate
    )
    expected = rates.start * domain_tokens
    while (
        len(rates.steps) < max_steps
        and np.abs(expected - target_totals).max() > tolerance * total_tokens
    ):
        residual, previous_loss = expected - target_totals, loss(expected)
        rates_df = df.withColumn("rate", rates.of(F.col("posteriors")))
        unclipped_df = rates_df.filter(
            F.abs(F.col("rate") - max_rate / 2) < max_rate / 2
        )
        unclipped_overlap = _compute_domain_totals(
            unclipped_df, F.col("posteriors"), len(domains), len(domains)
        )
        steps = [(step_size * metric @ residual).tolist() for step_size in _STEP_SIZES]
        steps += [
            (_pseudo_inverse(unclipped_overlap + damping * overlap) @ residual).tolist()
            for damping in _DAMPING_FACTORS
        ]
        new_rates = F.transform(
            F.lit(steps),
            lambda step: rates.stepped(F.col("rate"), F.col("posteriors"), step),
        )
        new_totals = _compute_domain_totals(
            rates_df, new_rates, len(steps), len(domains)
        )
        best_step, expected = min(
            zip(steps, new_totals, strict=True),
            key=lambda candidate: loss(candidate[1]),
        )
        rates = replace(rates, steps=(*rates.steps, best_step))
        if loss(expected) >= (1 - _MIN_IMPROVEMENT) * previous_loss:
            break
    return replace(
        rates, wanted=tuple(target_totals.tolist()), expected=tuple(expected.tolist())
    )


def with_copy_counts(
    docs: DataFrame,
    rates: SamplingRates,
    key: str = "doc_id",
    posteriors: str = "posteriors",
    seed: int = 0,
) -> DataFrame:
    """Add ``rate`` and ``copies`` columns, where ``copies`` is the rate after unbiased stochastic rounding.

    The random draw depends only on the key and the seed, so it is stable across retries and identical for rows with
    the same key, including null. Existing columns with these names are overwritten.
    """
    rates_df = docs.withColumn("rate", rates.of(column(posteriors)))
    return rates_df.withColumn(
        "copies",
        F.floor(F.col("rate") + deterministic_uniform(column(key), seed, "mixing")),
    )


def repeat_rows(docs: DataFrame, copies: str = "copies") -> DataFrame:
    """Repeat each row ``copies`` times, dropping rows where the count is 0 or null."""
    temp_col = unique_name("copy")
    return docs.withColumn(
        temp_col, F.explode(F.array_repeat(F.lit(0), column(copies).cast("int")))
    ).drop(temp_col)


def _compute_domain_totals(
    df: DataFrame, factors: Column, num_factors: int, num_domains: int
) -> np.ndarray:
    """Sum ``factor * tokens * posteriors`` over all rows, returning a ``(num_factors, num_domains)`` matrix."""
    totals = np.zeros((num_factors, num_domains))
    if num_domains:
        sum_exprs = [
            F.expr(f"zeroifnull(sum(factor * tokens * posteriors[{i}]))")
            for i in range(num_domains)
        ]
        exploded_df = df.select(
            "tokens", "posteriors", F.posexplode(factors).alias("number", "factor")
        )
        for factor_index, *values in (
            exploded_df.groupBy("number").agg(*sum_exprs).collect()
        ):
            totals[factor_index] = values
    return totals


def _pseudo_inverse(matrix: np.ndarray) -> np.ndarray:
    return np.linalg.pinv(matrix, rcond=1e-9, hermitian=True)


def _dot(left: Column, right: Column) -> Column:
    return F.zeroifnull(
        F.aggregate(
            F.zip_with(left, right, lambda a, b: a * b),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )
    )
