"""Probability calibration for fraud scores.

Class weights make the forest behave as if half of all transactions were fraudulent, so its scores rank well but
overstate the risk. Isotonic regression maps them to observed fraud rates without changing their order.
"""

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from eventclass.errors import NoRowsError
from eventclass.operators.relational import create_local_df
from eventclass.schema import CLASS_COLUMN

_SCORE_DECIMALS = 3


def fit_calibrator(scored: DataFrame) -> IsotonicRegressionModel:
    """Fit a calibrator that adds ``fraud_probability`` to scored rows. Expects labelled rows held out from training.

    The final step of Spark's isotonic regression is not distributed, so the rows are pre-aggregated to a fraud rate
    per score rounded to three decimals. This leaves at most 1,001 points regardless of input size.
    """
    score_bin = F.round("fraud_score", _SCORE_DECIMALS)
    fraud_rates = scored.groupBy(score_bin).agg(avg(CLASS_COLUMN), count("*")).collect()
    if not fraud_rates:
        raise NoRowsError("There are no labelled rows to calibrate on")
    points = create_local_df(
        scored.sparkSession,
        fraud_rates,
        "fraud_score double, fraud_rate double, row_count bigint",
    )
    regression = IsotonicRegression(
        featuresCol="fraud_score",
        labelCol="fraud_rate",
        weightCol="row_count",
        predictionCol="fraud_probability",
    )
    return regression.fit(points)
