"""Estimate rule accuracies from rule agreement, without labelled data (Dawid and Skene, 1979; Ratner et al., 2016).

Each rule votes 1 (good), -1 (bad) or 0 (abstain). Given a document's true class, non-abstaining votes are independent
and correct with probability equal to the rule's accuracy. Documents with the same votes are indistinguishable to the
model, so expectation-maximization over vote pattern counts is equivalent to running it over all documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltline.functions.columns import as_column

# Priors that initialize and smooth each estimate. PRIOR_WEIGHT is a pseudo-count of documents.
PRIOR_ACCURACY = 0.85
PRIOR_GOOD_FRACTION = 0.7
PRIOR_WEIGHT = 10

# Assuming no rule is worse than chance prevents label switching. The upper bound keeps any rule from being certain.
_ACCURACY_RANGE = (0.5, 0.995)
_TOLERANCE = 1e-10
_MAX_ITERATIONS = 2_000


@dataclass(frozen=True)
class LabelModel:
    good_share: float
    accuracies: tuple[float, ...]

    @classmethod
    def fit(cls, df: DataFrame, votes: Column | str) -> LabelModel:
        """Fit the model to a column of vote arrays. Collects one count per distinct array, at most 3^num_rules."""
        pattern_counts = sorted(df.groupBy(votes).count().collect())
        if not pattern_counts:
            return cls(PRIOR_GOOD_FRACTION, ())
        return cls.from_counts(*(np.array(column) for column in zip(*pattern_counts)))

    @classmethod
    def from_counts(cls, patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Fit the model to vote patterns (one per row) and their document counts."""
        good_share = PRIOR_GOOD_FRACTION
        accuracies = np.full(patterns.shape[1], PRIOR_ACCURACY)
        num_votes = counts @ (patterns != 0)
        for _ in range(_MAX_ITERATIONS):
            expected_good = counts / (
                1 + np.exp(-_log_odds(good_share) - patterns @ _log_odds(accuracies))
            )
            expected_correct = expected_good @ (patterns > 0) + (
                counts - expected_good
            ) @ (patterns < 0)
            previous_params = np.append(accuracies, good_share)
            good_share = (expected_good.sum() + PRIOR_WEIGHT * PRIOR_GOOD_FRACTION) / (
                counts.sum() + PRIOR_WEIGHT
            )
            accuracies = (
                (expected_correct + PRIOR_WEIGHT * PRIOR_ACCURACY)
                / (num_votes + PRIOR_WEIGHT)
            ).clip(*_ACCURACY_RANGE)
            if (
                np.abs(np.append(accuracies, good_share) - previous_params).max()
                < _TOLERANCE
            ):
                break
        return cls(float(good_share), tuple(accuracies.tolist()))

    def good_probability(self, votes: Column | str) -> Column:
        """Return the posterior probability that a document is good, given its votes."""
        weights = _log_odds(np.array(self.accuracies)).tolist()
        weighted_votes = (
            as_column(votes)[index] * weight for index, weight in enumerate(weights)
        )
        return 1 / (
            1 + F.exp(-sum(weighted_votes, F.lit(float(_log_odds(self.good_share)))))
        )


def _log_odds(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))
