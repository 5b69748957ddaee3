"""Streaming jobs over the forecast feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliomark.functions.numeric import nan_to_null_columns
from heliomark.models import linear
from heliomark.operators import feed_health, forecasts, weather
from heliomark.operators.sites import with_site_attributes
from heliomark.schemas import MEASURES
from heliomark.session import cached
from heliomark.sources.outputs import OutputFolder
from heliomark.sources.tables import FleetTables
from heliomark.sources.versioned import LoadId, VersionedTable
from heliomark.streaming.feeds import FleetStreams


def stream_latest_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None
) -> DataFrame:
    """Maintain `current_forecasts`: the latest forecast per site and valid time.

    An older issue that arrives late never overwrites a newer one.
    """
    output = OutputFolder(spark, output_dir, "forecast-stream")
    forecasts_table = VersionedTable(output, "current_forecasts", "valid_time")

    def process_batch(batch_df: DataFrame, load: LoadId) -> None:
        forecasts_table.merge(batch_df, forecasts.freshest, load)

    streams = FleetStreams(FleetTables(spark, data_dir), output)
    forecasts_df = forecasts.with_valid_time(streams.forecasts())
    cleaned_df = forecasts_df.select(
        "site_id",
        "valid_time",
        "issue_time",
        "received_at",
        *nan_to_null_columns(MEASURES)
    )
    streams.run(cleaned_df, process_batch, every)
    return forecasts_table.read()


def _aggregate_regional_outlook(
    weather_totals_df: DataFrame, models_df: DataFrame, sites: DataFrame
) -> DataFrame:
    scores_df = linear.predict_all(
        weather.build_model_features(weather_totals_df),
        models_df,
        weather.WEATHER_FEATURES,
    )
    return (
        with_site_attributes(scores_df, sites, "region_code")
        .groupBy("model_id", "region_code", "date")
        .agg(
            F.count("*").alias("n_sites"),
            F.count("probability").alias("n_scored"),
            F.count_if(F.col("predicted") == 1).alias("n_high"),
            F.coalesce(F.sum("probability"), F.lit(0.0)).alias("expected_high"),
        )
    )


def stream_regional_outlook(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None
) -> DataFrame:
    """Maintain `outlook`: the expected number of high-generation sites per saved model, region and date.

    Each site-day's forecasts are accumulated across batches in `weather_totals`, and the dates
    affected by a batch are rescored.
    """
    tables = FleetTables(spark, data_dir)
    output = OutputFolder(spark, output_dir, "outlook-stream")
    totals_table = VersionedTable(output, "weather_totals", "date")
    outlook_table = VersionedTable(output, "outlook", "date", key=["date"])

    def process_batch(batch_df: DataFrame, load: LoadId) -> None:
        with cached(
            weather.day_totals(weather.build_day_ahead_samples(batch_df, tables.sites))
        ) as batch_totals_df:
            totals_table.merge(batch_totals_df, weather.add_up, load)
            affected_totals_df = totals_table.matching(
                F.broadcast(batch_totals_df.select("date").distinct())
            )
            outlook_table.upsert(
                _aggregate_regional_outlook(
                    affected_totals_df, tables.saved_models, tables.sites
                ),
                load,
            )

    streams = FleetStreams(tables, output)
    forecasts_df = streams.forecasts().select(
        "site_id", "issue_time", forecasts.LEAD_COLUMN, *MEASURES
    )
    streams.run(forecasts_df, process_batch, every)
    return outlook_table.read()


def stream_generation_vs_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None
) -> DataFrame:
    """Maintain `hours`: hourly generation and forecast per site, with an alert for sunny hours with no generation.

    Both feeds are aggregated into the same rows, so either may arrive first and there is no join
    fan-out. Returns the hours that have data from both feeds.
    """
    tables = FleetTables(spark, data_dir)
    output = OutputFolder(spark, output_dir, "alert-stream")
    hours_table = VersionedTable(output, "hours", "hour_start")

    def process_batch(batch_df: DataFrame, load: LoadId) -> None:
        hours_table.merge(batch_df, feed_health.add_up_hours, load)

    streams = FleetStreams(tables, output)
    streams.run(
        feed_health.hourly_contributions(streams.telemetry(), streams.forecasts()),
        process_batch,
        every,
    )
    matched_df = hours_table.read().dropna(subset=["n_readings", "n_forecasts"])
    return matched_df.select(
        "site_id",
        "hour_start",
        "n_readings",
        "mean_pv",
        "n_forecasts",
        "mean_ghi",
        "alert",
    )
