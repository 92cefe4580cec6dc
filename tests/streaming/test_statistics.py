import math

import pytest

from eventclass.sources.tables import stream_table
from eventclass.streaming.statistics import ClassWeightTracker, MomentTracker
from tests.support.builders import append_parquet_file, make_feature_vector
from tests.support.comparison import assert_rows


@pytest.fixture
def resumed(spark, tmp_path, stop_after_writing):
    """Run a tracker over two batches, with a restart between them and late rows in the second."""

    def run_with_restart(tracker_type):
        def make_tracker():
            return tracker_type(
                stream_table(spark, str(tmp_path), "card_txns"), str(tmp_path / "state")
            )

        append_parquet_file(
            tmp_path,
            "card_txns",
            [
                (1, 1, *make_feature_vector(v1=1.0), 0),
                (2, 1, *make_feature_vector(time_s=-1.0), 1),
            ],
        )
        stop_after_writing(make_tracker())
        late_rows = [(3, 2, *make_feature_vector(v1=4.0), 1)] * 2
        append_parquet_file(
            tmp_path,
            "card_txns",
            [
                *late_rows,
                (4, 2, *make_feature_vector(v2=math.nan), 0),
                (5, 2, *make_feature_vector(), None),
            ],
        )
        return make_tracker().drain()

    return run_with_restart


def test_late_rows_update_both_class_weights_for_their_period(resumed):
    assert_rows(
        resumed(ClassWeightTracker).result(),
        [(-1, 1, 1, 1, 1.0), (0, 0, 1, 3, 3.0), (0, 1, 2, 3, 1.5)],
    )


def test_drift_compares_running_moments_with_scaler_statistics(resumed):
    drift_df = (
        resumed(MomentTracker)
        .drift_from(make_feature_vector(1.0), make_feature_vector(2.0, v2=0.0))
        .filter("feature IN ('v1', 'v2')")
    )
    expected = [
        (-1, "v1", 1, 0.0, 0.0, -0.5, 0.0),
        (-1, "v2", 1, 0.0, 0.0, None, None),
        (0, "v1", 3, 3.0, 3**0.5, 1.0, 3**0.5 / 2),
        (0, "v2", 3, 0.0, 0.0, None, None),
    ]
    assert_rows(drift_df, expected)
