"""Proportional hazards: how covariates change the rate of an event over time."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_GAIN, MOST_STEPS = 1e-12, 50


class _RiskSets:
    """Sums over the persons still at risk on every day with an event, for given coefficients.

    A pass over the patterns gives one row of sums per day followed; their
    number is bounded by the length of the follow-up, not by the persons.
    """

    def __init__(self, patterns: DataFrame, covariates: Sequence[str]):
        self.patterns, self.covariates = patterns, covariates
        self.pairs = list(combinations_with_replacement(range(len(covariates)), 2))
        first = patterns.agg(F.sum("n"), *[F.sum(F.col(c) * F.col("n")) for c in covariates]).first()
        self.means = [float(total) / first[0] if first[0] else 0.0 for total in first[1:]]

    def at(self, beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Log partial likelihood, its slope and the information matrix."""
        x = [F.col(c).cast("double") - F.lit(m) for c, m in zip(self.covariates, self.means, strict=True)]
        score = sum((F.lit(float(b)) * value for b, value in zip(beta, x, strict=True)), F.lit(0.0))
        events, hazard = F.when(F.col("event"), F.col("n")).otherwise(0), F.col("n") * F.exp(score)
        sums = [F.sum(events), F.sum(events * score), *[F.sum(events * value) for value in x],
                F.sum(hazard), *[F.sum(hazard * value) for value in x],
                *[F.sum(hazard * x[i] * x[j]) for i, j in self.pairs]]
        rows = np.array([tuple(r)[1:] for r in self.patterns.groupBy("day").agg(*sums).orderBy(F.desc("day")).collect()],
                        float)
        k = len(self.covariates)
        own, at_risk = rows[:, :2 + k], np.cumsum(rows[:, 2 + k:], axis=0)
        own, at_risk = own[own[:, 0] > 0], at_risk[own[:, 0] > 0]
        n, total = own[:, 0], at_risk[:, 0]
        mean = at_risk[:, 1:1 + k] / total[:, None]
        information = np.zeros((k, k))
        for place, (i, j) in enumerate(self.pairs):
            spread = at_risk[:, 1 + k + place] / total - mean[:, i] * mean[:, j]
            information[i, j] = information[j, i] = (n * spread).sum()
        return (float(own[:, 1].sum() - (n * np.log(total)).sum()),
                own[:, 2:].sum(0) - (n[:, None] * mean).sum(0), information)


def hazard_ratios(persons: DataFrame, covariates: Sequence[str]) -> DataFrame:
    """Cox regression of the time to an event: one row per covariate.

    `persons` has one row per person: `day`, the last day followed, `event`,
    whether that day ended in the event (else the person is censored), and the
    covariates, which must not be null. Columns: covariate, coefficient,
    hazard_ratio, standard_error. The unpenalised partial likelihood is
    maximised, with Breslow's handling of ties. Where it has no unique finite
    maximum (no events, a constant covariate, or one that separates), the three
    numbers are null.
    """
    spark = persons.sparkSession
    patterns = persons.groupBy("day", "event", *covariates).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    beta, errors = np.zeros(len(covariates)), None
    if not patterns.where("event").isEmpty():
        sets = _RiskSets(patterns, covariates)
        likelihood, slope, information = sets.at(beta)
        for _ in range(MOST_STEPS):
            if np.linalg.matrix_rank(information) < len(covariates):
                break
            step = np.linalg.solve(information, slope)
            if slope @ step < LEAST_GAIN:
                errors = np.sqrt(np.diag(np.linalg.inv(information)))
                break
            new = sets.at(beta + step)
            while not new[0] >= likelihood - 1e-9 * abs(likelihood) and np.abs(step).max() > 1e-9:
                step = step / 2
                new = sets.at(beta + step)
            beta, (likelihood, slope, information) = beta + step, new
    rows = [(name, float(b), float(np.exp(b)), float(e)) if errors is not None else (name, None, None, None)
            for name, b, e in zip(covariates, beta, errors if errors is not None else beta, strict=True)]
    return spark.createDataFrame(rows, "covariate string, coefficient double, hazard_ratio double, standard_error double")
