"""Alerts for saved searches."""

from pyspark.sql import DataFrame, SparkSession

from plotlex.search.boolean import match_plots
from plotlex.sources.versioned import AppendTable
from plotlex.streaming.view import StreamingView


class SearchAlerts(StreamingView):
    """One ``(search_id, plot_id, movie_id)`` alert per incoming plot and matching saved search."""

    def __init__(self, spark: SparkSession, folder: str, searches: DataFrame):
        super().__init__(spark, folder)
        self.searches = searches
        schema = "search_id bigint, plot_id bigint, movie_id bigint"
        self.alerts = AppendTable(spark, self.path("alerts"), schema)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self.alerts.commit(match_plots(self.searches, batch_df), batch_id)

    def read(self) -> DataFrame:
        return self.alerts.read()
