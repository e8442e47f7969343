"""Document quality filtering with weak supervision, in pure Spark SQL.

Each labeling rule votes good or bad on a document, or abstains. Rule accuracies are not assumed:
expectation-maximisation (Dawid and Skene, 1979) estimates each rule's confusion matrix from the
agreement between rules across the corpus. Documents are then scored by their posterior probability
of being good, so reliable rules can outweigh a noisy one.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.llm import documents
from ticklake.llm.text_stats import text_stats
from ticklake.sources import scratch

BAD, ABSTAIN, GOOD = 0, 1, 2

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# The corpus is aggregated to one count per vote pattern, and there are 3 ** rules patterns.
MAX_RULES = 12


@dataclass(frozen=True)
class LabelingRule:
    """A labeling function based on ``measure``, a SQL expression over `text_stats`.

    Votes good inside the ``typical`` range and bad outside the ``tolerable`` range. Abstains
    otherwise, or if the measure is null.
    """

    name: str
    measure: str
    typical: tuple[float, float]
    tolerable: tuple[float, float]

    def vote(self) -> Column:
        """Return a column that evaluates to `GOOD`, `BAD` or `ABSTAIN`."""
        value = F.expr(self.measure)
        is_good = value.between(*self.typical)
        is_bad = ~value.between(*self.tolerable)
        return F.when(is_good, GOOD).when(is_bad, BAD).otherwise(ABSTAIN)


RULES = (
    LabelingRule("symbols", "try_divide(n_symbols, n_words)", (0, 0.02), (0, 0.1)),
    LabelingRule(
        "capitals", "try_divide(n_capitals, word_chars)", (0.005, 0.1), (0, 0.3)
    ),
    LabelingRule("digits", "try_divide(n_digits, word_chars)", (0, 0.03), (0, 0.2)),
    LabelingRule("word_length", "try_divide(word_chars, n_words)", (4, 7), (3, 10)),
    LabelingRule("non_words", "try_divide(n_non_words, n_words)", (0, 0.05), (0, 0.2)),
    LabelingRule(
        "short_words",
        "try_divide(n_short_words - n_non_words, n_words)",
        (0.2, 0.6),
        (0.1, 1),
    ),
    LabelingRule(
        "sentence_length", "n_words / greatest(n_sentences, 1)", (5, 40), (3, 100)
    ),
    LabelingRule(
        "repeated_lines", "try_divide(n_dup_lines, n_lines)", (0, 0.1), (0, 0.3)
    ),
    LabelingRule(
        "repeated_phrases", "try_divide(n_repeat_words, n_words)", (0, 0.15), (0, 0.35)
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene model: ``priors[label]`` and ``vote_rates[rule, label, vote]``; label 1 is good."""

    rules: Sequence[LabelingRule]
    priors: np.ndarray
    vote_rates: np.ndarray

    @classmethod
    def fit(
        cls, stats: DataFrame, rules: Sequence[LabelingRule] = RULES
    ) -> "LabelModel":
        """Fit the model on rows of `text_stats` counts. No labels are required."""
        if not 0 < len(rules) <= MAX_RULES:
            raise ValueError(f"there must be between 1 and {MAX_RULES} rules")
        pattern_counts = sorted(
            stats.groupBy(*(rule.vote() for rule in rules)).count().collect()
        )
        pattern_counts = np.array(pattern_counts, np.int64).reshape(-1, len(rules) + 1)
        return cls(
            rules, *fit_label_model(pattern_counts[:, :-1], pattern_counts[:, -1])
        )

    def accuracies(self) -> dict[str, float]:
        """Return each rule's estimated accuracy, excluding abstentions."""
        joint = self.vote_rates * self.priors[:, None]
        correct = joint[:, 0, BAD] + joint[:, 1, GOOD]
        incorrect = joint[:, 0, GOOD] + joint[:, 1, BAD]
        return dict(
            zip(
                (rule.name for rule in self.rules),
                (correct / (correct + incorrect)).tolist(),
            )
        )

    def probability(self) -> Column:
        """Return the posterior probability that a document is good, given its counts."""
        log_odds = F.lit(float(np.log(self.priors[1] / self.priors[0])))
        for rule, (p_given_bad, p_given_good) in zip(self.rules, self.vote_rates):
            log_odds += F.lit(np.log(p_given_good / p_given_bad).tolist())[rule.vote()]
        return 1 / (1 + F.exp(-log_odds))


def judge_quality(
    docs: DataFrame, rules: Sequence[LabelingRule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, the `text_stats` counts and the filter decision for every row.

    ``base_failed`` flags texts too short or too repetitive to vote on, including null and empty
    ones. ``quality`` is the posterior probability and ``kept`` is the decision. Texts are read once
    and omitted from the output; other columns are ignored. Duplicate rows are counted separately.
    """
    stats = text_stats(documents.valid_text())
    doc_stats = docs.select("doc_id", F.inline(F.array(stats)))
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    doc_stats = doc_stats.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )
    doc_stats = scratch.materialize(doc_stats, "text-stats")
    model = LabelModel.fit(doc_stats.filter("NOT base_failed"), rules)
    passes_filter = ~F.col("base_failed") & (F.col("quality") >= min_probability)
    return doc_stats.withColumn("quality", model.probability()).withColumn(
        "kept", passes_filter
    )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate class priors and vote rates from vote pattern counts by expectation-maximisation.

    Adds pseudocounts under which the rules do better than chance. These identify which of the two
    latent classes is the good one and keep the estimate well defined on any corpus.
    """
    pseudocounts = np.array([[4.0, 3.0, 3.0], [0.1, 1.9, 8.0]])
    one_hot = np.eye(3)[votes]
    posterior = np.where((votes == BAD).any(axis=1), 0.1, 1.0)
    for _ in range(1000):
        weights = np.column_stack([1 - posterior, posterior]) * counts[:, None]
        totals = np.einsum("pt,prv->rtv", weights, one_hot) + pseudocounts
        priors = totals[0].sum(axis=1) / totals[0].sum()
        rates = totals / totals.sum(axis=2, keepdims=True)
        joint = np.exp(np.einsum("prv,rtv->pt", one_hot, np.log(rates))) * priors
        previous = posterior
        posterior = joint[:, 1] / joint.sum(axis=1)
        if np.allclose(posterior, previous, atol=1e-9):
            break
    return priors, rates
