"""Deployment settings and their defaults."""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column

# Maximum number of sample keys listed in a directory or upload report.
SAMPLE_SIZE = 10

# Maximum tree depth supported by Spark ML.
MAX_TREE_DEPTH = 30


@dataclass(frozen=True)
class TrainingSettings:
    """Train/test split settings and random forest hyperparameters.

    ``weight_scope`` selects the rows used to compute class weights: all rows, or the training set only.

    By default, duplicate CSV lines are assigned to splits independently, so heavy duplication does not skew the test
    fraction. With ``copies_together`` they go to the same split, so duplicates of test rows cannot leak into training.
    """

    trees: int = 100
    max_depth: int = 10
    max_bins: int = 32
    test_fraction: float = 0.2
    seed: int = 42
    weight_scope: Literal["all", "train"] = "all"
    copies_together: bool = False

    def __post_init__(self) -> None:
        if self.trees < 1:
            raise ValueError(f"trees must be at least 1, got {self.trees}")
        if not 0 <= self.max_depth <= MAX_TREE_DEPTH:
            raise ValueError(
                f"max_depth must lie between 0 and {MAX_TREE_DEPTH}, got {self.max_depth}"
            )
        if self.max_bins < 2:
            raise ValueError(f"max_bins must be at least 2, got {self.max_bins}")
        if not 0 <= self.test_fraction < 1:
            raise ValueError(
                f"test_fraction must be at least 0 and below 1, got {self.test_fraction}"
            )
        if self.weight_scope not in ("all", "train"):
            raise ValueError(
                f"weight_scope must be 'all' or 'train', got {self.weight_scope!r}"
            )


@dataclass(frozen=True)
class BucketLayout:
    """Bucket prefixes for raw files, processed datasets and the model, and the file suffix that triggers a run."""

    raw_prefix: str = "raw/"
    processed_prefix: str = "processed/"
    model_prefix: str = "models/card_model_latest/"
    trigger_suffix: str = ".csv"

    def is_raw(self, key: Column) -> Column:
        """Return whether the key is under the raw prefix, and so is read by a run over all raw files."""
        return key.startswith(self.raw_prefix)

    def is_trigger(self, key: Column) -> Column:
        """Return whether an upload with this key triggers a run."""
        return self.is_raw(key) & key.endswith(self.trigger_suffix)
