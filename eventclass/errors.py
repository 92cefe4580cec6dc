"""Exceptions that callers can handle."""


class UntrainableData(ValueError):
    """No model can be trained on the input. ``status`` is the reason code recorded in the run log."""

    status: str

    def __init__(self, message: str, loaded_rows: int = 0, fraud_rows: int = 0):
        super().__init__(message)
        self.loaded_rows = loaded_rows
        self.fraud_rows = fraud_rows


class NoRowsError(UntrainableData):
    """No valid rows were loaded."""

    status = "no_rows"


class MissingClassError(UntrainableData):
    """The data contains only one class: all fraud or all non-fraud."""

    status = "one_class"


class NoTrainRowsError(UntrainableData):
    """All loaded rows were assigned to the test split, leaving the training set empty."""

    status = "no_train_rows"


class InvalidRows(ValueError):
    """Strict validation found rows or files that cannot be used for training."""


class MissingFeatures(ValueError):
    """The scoring input is missing a feature that the model requires."""


class ModelNotFound(FileNotFoundError):
    """No model was found at the expected location."""


class ModelTooLarge(ValueError):
    """The model exceeds the size limit for distribution to executors."""
