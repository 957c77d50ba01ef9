"""Time-based train/test splits for evaluating models on unseen dates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.operators.parsing import with_valid_date

HOLDOUT_DAYS = 7


def split_latest_dates(
    df: DataFrame, num_dates: int = HOLDOUT_DAYS
) -> tuple[DataFrame, DataFrame]:
    """Return (train, test), holding out the latest ``num_dates`` valid dates and casting ``log_date`` to a date."""
    date_col = F.col("log_date")
    valid_dates = with_valid_date(df.select(date_col).distinct())
    test_dates = [
        row.log_date.isoformat()
        for row in valid_dates.orderBy(date_col.desc()).limit(num_dates).collect()
    ]
    return with_valid_date(df.where(~date_col.isin(test_dates))), with_valid_date(
        df.where(date_col.isin(test_dates))
    )
