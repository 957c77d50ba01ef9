"""Predict the pages a visitor is most likely to open next, for prefetching.

A first-order Markov model: predict each page's most frequent successors, falling back to the site's most
frequent destinations when a page is unseen or has too few successors.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.clock import DAY
from logweir.models.holdout import HOLDOUT_DAYS
from logweir.operators.navigation import extract_page_transitions
from logweir.operators.skew import salted_join
from logweir.storage.scratch import materialize


@dataclass(frozen=True)
class NextPage:
    """Markov model holding each page's top ``count`` successors and the most frequent destinations overall."""

    successors: DataFrame
    favourites: list[str]
    count: int

    @classmethod
    def fit(cls, transitions: DataFrame, top_k: int = 3) -> "NextPage":
        """Fit the model on individual page transitions (``from_page``, ``to_page``)."""
        by_frequency = [F.desc("moves"), "to_page"]
        transition_counts = materialize(
            transitions.groupBy("from_page", "to_page").agg(F.count("*").alias("moves"))
        )
        destination_counts = transition_counts.groupBy("to_page").agg(
            F.sum("moves").alias("moves")
        )
        top_destinations = [
            row.to_page
            for row in destination_counts.orderBy(*by_frequency)
            .limit(top_k + 1)
            .collect()
        ]
        rank = F.row_number().over(
            Window.partitionBy("from_page").orderBy(*by_frequency)
        )
        top_per_page = (
            transition_counts.withColumn("place", rank)
            .where(F.col("place") <= top_k)
            .groupBy("from_page")
        )
        ranked_pages = F.sort_array(F.collect_list(F.struct("place", "to_page")))[
            "to_page"
        ]
        return cls(
            top_per_page.agg(ranked_pages.alias("successors")), top_destinations, top_k
        )

    def predict(self, views: DataFrame) -> DataFrame:
        """Add ``predicted_pages``, most likely first, based on each row's ``from_page``."""
        fallback_pages = F.array_except(F.lit(self.favourites), F.array("from_page"))
        candidates = F.array_union(F.coalesce("successors", F.array()), fallback_pages)
        with_successors = salted_join(views, self.successors, "from_page", "left")
        return with_successors.select(
            *views.columns, F.slice(candidates, 1, self.count).alias("predicted_pages")
        )


def backtest(records: DataFrame) -> DataFrame:
    """Train on earlier transitions and return actual and predicted pages for the latest week's transitions."""
    transitions = materialize(extract_page_transitions(records))
    max_timestamp = transitions.agg(F.max("second")).first()[0] or 0
    is_held_out = F.col("second") > max_timestamp - HOLDOUT_DAYS * DAY
    test_df = transitions.where(is_held_out).select(
        "record_id", "from_page", F.col("to_page").alias("actual_page")
    )
    return NextPage.fit(transitions.where(~is_held_out)).predict(test_df)
