import math

import numpy as np
import pyarrow as pa
import pytest

from eventclass.operators import quantiles
from eventclass.schema import CLASS_COLUMN
from tests.support.comparison import assert_rows

# Large enough to exceed the quantile sketch's capacity.
ROW_COUNT = 54_321
_RNG = np.random.default_rng(0)
CLASSES = _RNG.integers(0, 2, ROW_COUNT)
COLUMNS = [
    _RNG.normal(size=ROW_COUNT),
    np.where(
        _RNG.random(ROW_COUNT) < 0.3,
        _RNG.random(ROW_COUNT),
        _RNG.choice([-0.0, 0.0, 1.0], ROW_COUNT),
    ),
    np.full(ROW_COUNT, 3.0),
    _RNG.choice([-1, 1], ROW_COUNT) * 10 ** _RNG.uniform(-300, 308, ROW_COUNT),
]


@pytest.fixture(scope="module")
def values(spark):
    feature_no = np.arange(len(COLUMNS)).repeat(ROW_COUNT)
    data = {
        "feature_no": feature_no,
        "value": np.concatenate(COLUMNS),
        CLASS_COLUMN: np.tile(CLASSES, len(COLUMNS)),
    }
    return spark.createDataFrame(pa.table(data))


def test_exact_quantiles_match_full_sort(values):
    expected = []
    for feature_no, column in enumerate(COLUMNS):
        for cut_no in range(1, 11):
            value = np.sort(column)[math.ceil(cut_no * ROW_COUNT / 10) - 1]
            left_classes = CLASSES[column <= value]
            expected.append(
                (
                    feature_no,
                    cut_no,
                    float(value),
                    len(left_classes),
                    int(left_classes.sum()),
                )
            )
    assert_rows(
        quantiles.exact_quantiles(values, 10, range(1, 11)).drop(
            "row_count", "fraud_rows"
        ),
        expected,
    )


def test_exact_quantiles_raise_on_incorrect_sketch_bounds(values, monkeypatch):
    original_estimates = quantiles._estimates
    monkeypatch.setattr(
        quantiles,
        "_estimates",
        lambda column, probabilities: original_estimates(column, [0.7, 0.8]),
    )
    with pytest.raises(Exception, match="outside its estimated bracket"):
        quantiles.exact_quantiles(values, 2, [1]).collect()


def test_approximate_quantiles_are_within_rank_error_tolerance(values):
    estimates = quantiles.approximate_quantiles(
        values, "feature_no", "value", 32, range(1, 32)
    ).collect()
    assert len(estimates) == 31 * len(COLUMNS)
    for feature_no, row_count, cut_no, value in estimates:
        column = COLUMNS[feature_no]
        assert row_count == ROW_COUNT and value in column
        assert (
            np.mean(column < value) - 0.001
            < cut_no / 32
            < np.mean(column <= value) + 0.001
        )
