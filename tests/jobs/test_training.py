import math
from dataclasses import replace

import pytest

from eventclass.errors import InvalidRows
from eventclass.jobs.validation import validate_transactions
from tests.support.builders import (
    HEADER,
    make_csv_line,
    make_csv_file_lines,
    make_labelled_rows,
    table,
    make_transaction_rows,
    make_feature_vector,
    write_file,
)
from tests.support.comparison import assert_rows


def _append_class_weights(rows):
    labels = [row[-1] for row in rows]
    return [(*row, len(rows) / labels.count(row[-1])) for row in rows]


def test_validation_separates_invalid_rows_and_raises_in_strict_mode(spark, tmp_path):
    valid_rows = make_transaction_rows(5) * 2
    transactions_df = table(
        spark, "card_txns", [*valid_rows, (9, 1, *make_feature_vector(v1=math.nan), 0)]
    )
    valid_df, rejected_df = validate_transactions(
        transactions_df, str(tmp_path / "lenient")
    )
    assert_rows(valid_df, valid_rows)
    assert_rows(rejected_df.select("txn_id", "reason"), [(9, "nan_feature")])
    with pytest.raises(InvalidRows, match="1 rows"):
        validate_transactions(transactions_df, str(tmp_path / "strict"), strict=True)
    assert not (tmp_path / "strict/validated").exists()
