"""Find personal data without labels, by weak supervision (Ratner et al., 2016). Tasks run only built-in functions.

Patterns propose spans and labelers vote on them. Expectation-maximisation estimates from their agreement how
reliable each labeler is, and the resulting soft labels train the classifier that has the last word. Both models
are fitted on the count of each pattern of votes over the whole corpus, a table whose size the labelers fix.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelmill.functions.columns import evaluate_once, named_struct
from channelmill.llm.documents import select_keyed_texts
from channelmill.llm.logistic import fit_logistic, logit, sigmoid
from channelmill.llm.pii_labelers import (
    SPAN_FINDERS,
    PII_KINDS,
    span_features,
    labeler_votes,
)
from channelmill.operators.skew import lookup
from channelmill.workspace import materialize

_CONTEXT_CHARS = 48
# What is believed before any span is seen, and how many spans that belief is worth.
_PRIOR_ACCURACY = 0.85
_PRIOR_SHARE = 0.4
_PRIOR_SPANS = 20
# A labeler beats chance but is never sure, and a kind alone never decides: without a vote, a span is not personal.
_ACCURACY_RANGE = (0.6, 0.98)
_SHARE_RANGE = (0.25, 0.45)
_MAX_PASSES = 500


@dataclass(frozen=True)
class SpanModel:
    """The estimated accuracy of each labeler, and the classifier's weights of votes, traits and kinds."""

    accuracies: dict[str, float]
    weights: dict[str, float]

    def probability(self) -> Column:
        """That a row of `candidate_spans` is personal data."""
        values = {
            name: (
                (F.col("kind") == name).cast("int")
                if name in PII_KINDS
                else F.col(name)
            )
            for name in self.weights
        }
        return 1 / (
            1
            + F.exp(
                -sum(values[name] * weight for name, weight in self.weights.items())
            )
        )


def find_candidate_spans(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The leftmost, non-overlapping matches of each finder: `doc`, `kind`, `start`, `end`, `base`, votes and traits.

    A text is split at a finder's matches, and the places are running sums of the lengths of gaps and matches.
    So the work is linear in the text, however many spans it has.
    """
    guards = list(dict.fromkeys(finder.guard for finder in SPAN_FINDERS))
    texts = select_keyed_texts(docs, id_col, text_col)
    guarded = texts.select(
        "*",
        evaluate_once(F.array(*(F.col("text").rlike(g) for g in guards))).alias(
            "passes"
        ),
    )
    searches = [
        F.when(
            F.col("passes")[guards.index(finder.guard)],
            F.regexp_extract_all("text", F.lit(finder.pattern), 0),
        )
        for finder in SPAN_FINDERS
    ]
    found = guarded.select(
        "doc", "text", F.posexplode(F.array(*searches)).alias("finder", "values")
    )
    gaps = F.coalesce(
        *(
            F.when(F.col("finder") == n, F.split("text", f.pattern))
            for n, f in enumerate(SPAN_FINDERS)
        )
    )
    found = found.filter(F.size("values") > 0).select(
        "doc", "finder", "values", evaluate_once(gaps).alias("gaps")
    )

    def in_context(value: Column, number: Column) -> Column:
        gap = F.col("gaps")[number]
        width = F.lit(_CONTEXT_CHARS)
        after = F.left(F.col("gaps")[number + 1], width)
        return named_struct(
            number=number,
            value=value,
            skipped=F.length(gap),
            before=F.right(gap, width),
            after=after,
        )

    matches = found.select(
        "doc", "finder", F.inline(F.transform("values", in_context))
    ).distinct()
    end = F.sum(F.col("skipped") + F.length("value")).over(
        Window.partitionBy("doc", "finder").orderBy("number")
    )
    placed = matches.withColumns(
        {
            "end": end,
            "kind": F.lit([finder.kind for finder in SPAN_FINDERS])[F.col("finder")],
        }
    )
    labelers = {**labeler_votes(), **span_features()}
    is_base = F.lit([finder.base for finder in SPAN_FINDERS])[F.col("finder")] & (
        F.col("well_formed") == 1
    )
    return placed.withColumns(labelers).select(
        "doc",
        "kind",
        (F.col("end") - F.length("value")).alias("start"),
        "end",
        is_base.alias("base"),
        *labelers,
    )


def fit_span_model(candidates: DataFrame) -> SpanModel:
    """Estimate the labelers' accuracies from all `candidate_spans`, and train the classifier on the soft labels.

    Where the corpus tells nothing, such as for a labeler that never votes, both keep their prior values.
    """
    labelers = list(labeler_votes())
    columns = [*labeler_votes(), *span_features()]
    patterns = sorted(candidates.groupBy(*columns, "kind").count().collect())
    values = np.array([row[: len(columns)] for row in patterns], float).reshape(
        -1, len(columns)
    )
    kinds = np.eye(len(PII_KINDS))[[PII_KINDS.index(row["kind"]) for row in patterns]]
    counts = np.array([row["count"] for row in patterns], float)
    accuracies, shares, soft_labels = estimate_labeler_accuracies(
        values[:, : len(labelers)], kinds, counts
    )
    believed = np.concatenate(
        [logit(accuracies), np.zeros(len(columns) - len(labelers)), logit(shares)]
    )
    weights, _ = fit_logistic(
        np.hstack([values, kinds]), soft_labels, counts, _PRIOR_SPANS / 4, believed / 2
    )
    return SpanModel(
        dict(zip(labelers, accuracies.tolist())),
        dict(zip([*columns, *PII_KINDS], weights.tolist())),
    )


def estimate_labeler_accuracies(
    ballots: np.ndarray, kinds: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each labeler's accuracy, each kind's share of true spans, and each pattern's probability of being true.

    A row of `ballots` is a pattern of votes, seen `counts` times in the kind that its row of `kinds` marks. Labelers
    are taken to err independently (Dawid and Skene, 1979).
    """
    accuracies = np.full(ballots.shape[1], _PRIOR_ACCURACY)
    shares = np.full(kinds.shape[1], _PRIOR_SHARE)
    truth = np.zeros(len(counts))
    for _ in range(_MAX_PASSES):
        before = truth
        truth = sigmoid(kinds @ logit(shares) + ballots @ logit(accuracies))
        if np.allclose(before, truth, rtol=0, atol=1e-9):
            break
        right = (counts * truth) @ (ballots > 0) + (counts * (1 - truth)) @ (
            ballots < 0
        )
        accuracies = (right + _PRIOR_SPANS * _PRIOR_ACCURACY) / (
            counts @ (ballots != 0) + _PRIOR_SPANS
        )
        shares = ((counts * truth) @ kinds + _PRIOR_SPANS * _PRIOR_SHARE) / (
            counts @ kinds + _PRIOR_SPANS
        )
        accuracies = accuracies.clip(*_ACCURACY_RANGE)
        shares = shares.clip(*_SHARE_RANGE)
    return accuracies, shares, truth


def detect_pii(
    docs: DataFrame,
    model: SpanModel | None = None,
    threshold: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Each row's `doc_id` and `spans`: `kind`, `start`, `end`, `base` and `probability`, by kind and then start.

    Places are code points, end exclusive. Base spans are the e-mail addresses, the IPv4 addresses, the card numbers
    of 13 to 19 digits that pass the Luhn check, and the international phone numbers of 9 to 15 digits. They always
    stay, even where they overlap. Any other candidate is added if its probability exceeds `threshold` and it
    overlaps neither a base span nor an earlier accepted one. Without a `model`, one is fitted on `docs`.
    A null or empty text has no spans, and repeated rows count once in fitting.
    """
    candidates = materialize(find_candidate_spans(docs, id_col, text_col))
    scored = candidates.withColumn(
        "probability", (model or fit_span_model(candidates)).probability()
    )
    accepted = _drop_overlapping_spans(
        scored.filter(F.col("base") | (F.col("probability") > threshold))
    )
    span = F.struct("kind", "start", "end", "base", "probability")
    ordered = F.sort_array(
        F.collect_list(
            named_struct(
                order=F.array_position(F.lit(PII_KINDS), F.col("kind")), span=span
            )
        )
    )
    found = accepted.groupBy("doc").agg(ordered["span"].alias("spans"))
    everyone = select_keyed_texts(docs, id_col, text_col).select("doc")
    return lookup(everyone, found, "doc", "left").select(
        "doc.doc_id", F.coalesce("spans", F.array()).alias("spans")
    )


def _drop_overlapping_spans(spans: DataFrame) -> DataFrame:
    in_text = Window.partitionBy("doc")
    earlier = in_text.orderBy("start", F.desc("end"), "kind").rowsBetween(
        Window.unboundedPreceding, -1
    )
    covered_to = F.max("end").over(earlier)
    next_base = F.min(F.when(F.col("base"), F.col("start"))).over(
        in_text.orderBy(F.desc("start"))
    )
    overlaps = F.coalesce(
        (covered_to > F.col("start")) | (next_base < F.col("end")), F.lit(False)
    )
    return (
        spans.withColumn("overlaps", overlaps)
        .filter("base OR NOT overlaps")
        .drop("overlaps")
    )
