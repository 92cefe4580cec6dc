"""Row-by-row reference implementations in pure Python."""

import datetime
import itertools
import math
import re
import statistics
from collections.abc import Iterable, Sequence

HOUR = datetime.timedelta(hours=1)
DECIMAL_PATTERN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def get_decision_path(
    tree: Sequence[tuple], scaled_features: Sequence[float]
) -> list[tuple]:
    """Return the nodes that a row visits, from the root to its leaf."""
    path = [tree[0]]
    while path[-1][0] >= 0:
        feature_no, threshold, left_no, right_no, *_ = path[-1]
        path.append(
            tree[left_no if scaled_features[feature_no] <= threshold else right_no]
        )
    return path


def class_probability(node: tuple, label: int = 1) -> float:
    return node[4 + label] / (node[4] + node[5])


def mean_leaf_probability(
    trees: Sequence[Sequence[tuple]], scaled_features: Sequence[float], label: int = 1
) -> float:
    return statistics.fmean(
        class_probability(get_decision_path(tree, scaled_features)[-1], label)
        for tree in trees
    )


def area_under_roc(classes_and_scores: Iterable[Sequence]) -> float:
    """Compute ROC AUC as the fraction of correctly ranked (fraud, non-fraud) pairs, counting ties as half."""
    rows = list(classes_and_scores)
    positive_scores, negative_scores = (
        [score for txn_class, score in rows if txn_class == target_class]
        for target_class in (1, 0)
    )
    return statistics.fmean(
        (pos > neg) + (pos == neg) / 2
        for pos, neg in itertools.product(positive_scores, negative_scores)
    )


def is_within_sampling_error(count: int, total: int, expected: float) -> bool:
    """Return whether ``count / total`` is within four standard errors of the expected proportion."""
    return (
        abs(count / total - expected) <= 4 * (expected * (1 - expected) / total) ** 0.5
    )


def _deduplicate_and_sort(arrivals: Iterable[tuple]) -> list[tuple]:
    return sorted(
        set(arrivals), key=lambda arrival: (arrival[0], arrival[2], arrival[1].encode())
    )


def expected_admissions(arrivals: Iterable[tuple]) -> list[tuple]:
    """Return each distinct (bucket, key, time), whether it passed its bucket's hourly rate limit, and the last admission time."""
    last_admitted_at, decisions = {}, []
    for bucket, key, event_time in _deduplicate_and_sort(arrivals):
        admitted = (
            bucket not in last_admitted_at
            or event_time >= last_admitted_at[bucket] + HOUR
        )
        if admitted:
            last_admitted_at[bucket] = event_time
        decisions.append((bucket, key, event_time, admitted, last_admitted_at[bucket]))
    return decisions


def expected_bursts(arrivals: Iterable[tuple]) -> list[tuple]:
    """Sessionize distinct arrivals per bucket, starting a new burst after a gap of more than an hour.

    Return the bucket, first and last event time, arrival count and distinct key count for each burst.
    """
    bursts: list[list[tuple]] = []
    for bucket, key, event_time in _deduplicate_and_sort(arrivals):
        if (
            not bursts
            or bursts[-1][-1][0] != bucket
            or event_time - bursts[-1][-1][2] > HOUR
        ):
            bursts.append([])
        bursts[-1].append((bucket, key, event_time))
    return [
        (
            burst[0][0],
            burst[0][2],
            burst[-1][2],
            len(burst),
            len({key for _, key, _ in burst}),
        )
        for burst in bursts
    ]


def _parse_csv_fields(line: str) -> list[str]:
    fields, in_quotes = [""], False
    for character in line:
        in_quotes ^= character == '"'
        if character == "," and not in_quotes:
            fields.append("")
        else:
            fields[-1] += character
    stripped = (field.strip(" \t\r\n") for field in fields)
    return [
        field[1:-1] if len(field) > 1 and field[0] == field[-1] == '"' else field
        for field in stripped
    ]


def get_rejection_reason(line: str) -> str | None:
    """Return the reason a labelled CSV data line is rejected for training, or None if it is valid."""
    *features, txn_class = _parse_csv_fields(line)
    if len(features) != 30:
        return "too_few_fields" if len(features) < 30 else "too_many_fields"
    if not all(
        field in ("", "NaN", "Inf", "-Inf") or DECIMAL_PATTERN.fullmatch(field)
        for field in features
    ):
        return "bad_feature"
    if txn_class and not (
        re.fullmatch("[+-]?[0-9]+", txn_class) and -(2**31) <= int(txn_class) < 2**31
    ):
        return "bad_class"
    if "" in features:
        return "null_feature"
    if not all(math.isfinite(float(field)) for field in features):
        return "nonfinite_feature"
    if not txn_class:
        return "null_class"
    return None if int(txn_class) in (0, 1) else "unknown_class"
