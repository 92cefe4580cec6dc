from collections.abc import Callable

import pytest
from pyspark.errors import StreamingQueryException

from eventclass.streaming.job import StreamJob


@pytest.fixture
def stop_after_writing(monkeypatch) -> Callable[[StreamJob], None]:
    """Return a runner that fails a job after a micro-batch is written but before Spark commits it to the checkpoint."""

    def run_until_failure(job: StreamJob) -> None:
        original_write_batch = job.write_batch

        def write_and_fail(batch_df, label):
            original_write_batch(batch_df, label)
            raise OSError("stopped on purpose")

        monkeypatch.setattr(job, "write_batch", write_and_fail)
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            job.drain()

    return run_until_failure
