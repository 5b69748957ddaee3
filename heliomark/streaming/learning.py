"""Online training of the weather-only classifier from the live feeds.

Training advances in steps of one UTC arrival date. A site-day's `ready_on` is the first such date
by the end of which it has a midday reading and every weather feature, and its one-day grace period
has elapsed. Once both feeds have moved past a step, the site-days that became ready on it are
labeled from the data received by then, scored, and only then used for training.

Steps depend only on `received_at`, so predictions are independent of batch size, and rows that
are weeks late are used for training when they arrive.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heliomark.functions.numeric import quoted
from heliomark.models import online
from heliomark.operators import forecasts, labels, telemetry, training, weather
from heliomark.operators.labels import DEFAULT_RULE
from heliomark.schemas import MEASURES, SITE_DAY_KEY
from heliomark.session import checkpoint_table, create_local_dataframe
from heliomark.sources.outputs import OutputFolder
from heliomark.sources.tables import FleetTables
from heliomark.sources.versioned import LoadId, VersionedTable
from heliomark.streaming.feeds import FleetStreams, replay_archive

# Number of days to wait for late-arriving rows after a day ends.
GRACE_PERIOD_DAYS = 1

ARRIVAL_KEY = [*SITE_DAY_KEY, "arrived_on"]


@dataclass(frozen=True)
class _Progress:
    """Training state: each feed's latest arrival date, the next unprocessed step, and the model trained so far."""

    COLUMNS = (
        "meter_day date, forecast_day date, next_step date,"
        " n_learned long, coefficients array<double>, precision array<array<double>>"
    )

    meter_day: date | None = None
    forecast_day: date | None = None
    next_step: date | None = None
    belief: online.Belief = field(default_factory=online.Belief)

    @classmethod
    def load(cls, table: VersionedTable) -> "_Progress":
        if not table.exists:
            return cls()
        row = table.read().first()
        posterior = online.Belief(
            np.array(row.coefficients), np.array(row.precision), row.n_learned
        )
        return cls(row.meter_day, row.forecast_day, row.next_step, posterior)

    def as_table(self, spark: SparkSession) -> DataFrame:
        row = (
            vars(self)
            | vars(self.belief)
            | {"precision": self.belief.precision.tolist()}
        )
        return create_local_dataframe(spark, [row], self.COLUMNS)

    def after(self, batch_df: DataFrame) -> "_Progress":
        """Return a copy with each feed advanced to its latest arrival date in `batch_df`."""
        latest_dates = dict(
            batch_df.groupBy("is_reading")
            .agg(F.to_date(F.max("received_at")))
            .collect()
        )
        return replace(
            self,
            meter_day=max(
                filter(None, [self.meter_day, latest_dates.get(True)]), default=None
            ),
            forecast_day=max(
                filter(None, [self.forecast_day, latest_dates.get(False)]), default=None
            ),
        )

    def first_open_step(self) -> Column:
        return F.lit(self.next_step).cast("date")

    def is_learned(self) -> Column:
        return F.coalesce(F.col("ready_on") < self.first_open_step(), F.lit(False))


def _first_arrival_dates(totals_df: DataFrame, count_cols: Sequence[str]) -> DataFrame:
    """Replace each of `count_cols` with the arrival date if the count is positive, and with null otherwise."""
    return totals_df.select(
        *SITE_DAY_KEY,
        *(
            F.when(F.col(name) > 0, F.col("arrived_on")).alias(name)
            for name in count_cols
        ),
    )


def _compute_readiness(arrivals: DataFrame) -> DataFrame:
    """Return each required input's first arrival date per site-day, and `ready_on` once all have arrived."""
    required_cols = [
        name for name in arrivals.columns if name not in (*SITE_DAY_KEY, "ready_on")
    ]
    is_complete = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in required_cols))
    return (
        arrivals.groupBy(*SITE_DAY_KEY)
        .agg(*(F.min(name).alias(name) for name in required_cols))
        .withColumn(
            "ready_on",
            F.when(
                is_complete,
                F.greatest(F.date_add("date", GRACE_PERIOD_DAYS), *required_cols),
            ),
        )
    )


class _IncrementalTrainer:
    def __init__(self, output: OutputFolder):
        self.spark = output.spark
        self.generation = VersionedTable(
            output, "generation_totals", "date", ARRIVAL_KEY
        )
        self.weather = VersionedTable(output, "weather_totals", "date", ARRIVAL_KEY)
        self.days = VersionedTable(output, "days", "date")
        self.peaks = VersionedTable(output, "peaks", "site_id")
        self.predictions = VersionedTable(output, "predictions", "date")
        self.model = VersionedTable(output, "model")

    def absorb(
        self,
        readings_df: DataFrame,
        samples_df: DataFrame,
        progress: _Progress,
        load: LoadId,
    ) -> None:
        """Merge a batch into the state tables. Rows from an already processed step are assigned to the next one."""
        arrived_on = F.greatest(
            F.to_date("received_at"), progress.first_open_step()
        ).alias("arrived_on")
        generation_df = checkpoint_table(
            labels.aggregate_daily_totals(readings_df, also_by=[arrived_on])
        )
        forecast_df = checkpoint_table(
            weather.day_totals(samples_df, also_by=[arrived_on])
        )
        self.generation.merge(
            generation_df,
            lambda totals_df: labels.add_up(totals_df, ["arrived_on"]),
            load,
        )
        self.weather.merge(
            forecast_df,
            lambda totals_df: weather.add_up(totals_df, ["arrived_on"]),
            load,
        )

        arrivals_df = _first_arrival_dates(generation_df, ["n_mid"]).unionByName(
            _first_arrival_dates(
                forecast_df, [f"{measure}_count_mid" for measure in MEASURES]
            ),
            allowMissingColumns=True,
        )
        self.days.merge(arrivals_df, _compute_readiness, load)

        def compact_peaks(peaks_df: DataFrame) -> DataFrame:
            """Keep one peak per site and pending step, collapsing all processed steps into a single row."""
            step = F.greatest("arrived_on", progress.first_open_step()).alias(
                "arrived_on"
            )
            return peaks_df.groupBy("site_id", step).agg(
                F.max("peak_w").alias("peak_w")
            )

        self.peaks.merge(generation_df, compact_peaks, load)

    def advance(self, progress: _Progress, end_step: date | None, load: LoadId) -> None:
        """Process the steps before `end_step`. The model is written last, so a retried batch gets the same scores."""
        end_step = max(filter(None, [end_step, progress.next_step]), default=None)
        if end_step != progress.next_step or not self.predictions.exists:
            new_progress = replace(progress, next_step=end_step)
            ready_df = (
                self.days.read()
                .filter(new_progress.is_learned() & ~progress.is_learned())
                .select(*SITE_DAY_KEY, "ready_on")
            )
            scored_df, posterior = online.score_then_learn(
                progress.belief, self._training_days(ready_df), "ready_on"
            )
            self.predictions.upsert(scored_df, load)
            progress = replace(new_progress, belief=posterior)
        self.model.overwrite(progress.as_table(self.spark), load)

    def _training_days(self, ready_df: DataFrame) -> DataFrame:
        """Build point-in-time features and labels for `ready_df`, using the data and site peak as of `ready_on`."""
        ready_df = checkpoint_table(ready_df)

        def read_as_of_ready_date(
            table: VersionedTable, join_keys: list[str]
        ) -> DataFrame:
            return (
                table.near(ready_df)
                .join(ready_df, join_keys)
                .filter(F.col("arrived_on") <= F.col("ready_on"))
            )

        peaks_df = (
            read_as_of_ready_date(self.peaks, ["site_id"])
            .groupBy(*ready_df.columns)
            .agg(F.max("peak_w").alias("site_peak"))
        )
        label = DEFAULT_RULE.label(labels.mean_mid_day(), F.col("site_peak")).alias(
            "pv_labeled"
        )
        labels_df = (
            labels.add_up(read_as_of_ready_date(self.generation, SITE_DAY_KEY))
            .join(peaks_df, SITE_DAY_KEY)
            .select(*ready_df.columns, label)
        )
        return training.join_labels(
            weather.build_model_features(
                weather.add_up(read_as_of_ready_date(self.weather, SITE_DAY_KEY))
            ),
            labels_df,
        )


def _select_daily_issues(raw_df: DataFrame) -> DataFrame:
    return forecasts.daily_issues(raw_df).select(
        "site_id", "received_at", "issue_time", forecasts.LEAD_COLUMN, *MEASURES
    )


def _in_date_range(day: Column, first_day: date | None, end_day: date | None) -> Column:
    return (
        day.isNotNull()
        & (first_day is None or day >= first_day)
        & (end_day is None or day < end_day)
    )


def _run_online_classifier(
    feed_tables: FleetTables,
    sites: DataFrame,
    output: OutputFolder,
    every: str | None,
    *day_range: date | None,
) -> DataFrame:
    output.pin_settings("learning", day_range=day_range)
    streams = FleetStreams(feed_tables, output)
    trainer = _IncrementalTrainer(output)

    def process_batch(batch_df: DataFrame, load: LoadId) -> None:
        if trainer.model.has(load):
            return
        progress = _Progress.load(trainer.model).after(batch_df)
        readings_df = batch_df.filter(
            F.col("pv_all").isNotNull() & _in_date_range(F.to_date("dates"), *day_range)
        )
        samples_df = weather.build_day_ahead_samples(
            batch_df, sites, keep=["received_at"]
        )
        trainer.absorb(
            readings_df,
            samples_df.filter(_in_date_range(F.col("date"), *day_range)),
            progress,
            load,
        )
        latest_dates = [progress.meter_day, progress.forecast_day]
        trainer.advance(
            progress, min(latest_dates) if all(latest_dates) else None, load
        )

    telemetry_df = streams.telemetry()
    combined_df = (
        telemetry_df.select(
            "site_id",
            "received_at",
            "dates",
            telemetry.pv_total(telemetry_df).alias("pv_all"),
        )
        .unionByName(
            _select_daily_issues(streams.forecasts()), allowMissingColumns=True
        )
        .withColumn("is_reading", F.col("issue_time").isNull())
    )
    streams.run(combined_df, process_batch, every)
    return trainer.predictions.read()


def train_online_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    every: str | None = None,
    first_day: date | None = None,
    end_day: date | None = None,
) -> DataFrame:
    """Incrementally train a weather-only classifier from the feeds, optionally only on [`first_day`, `end_day`).

    Each completed site-day is labeled, scored by the current model, and only then used for
    training, so `predictions` measures out-of-sample performance. `model` stores the trained
    state. A site-day is used once; readings that arrive later still count toward the peak used
    to label later days. `get_pending_site_days` lists the site-days that have not been used yet.
    """
    tables = FleetTables(spark, data_dir)
    return _run_online_classifier(
        tables,
        tables.sites,
        OutputFolder(spark, output_dir, "learning-stream"),
        every,
        first_day,
        end_day,
    )


def get_pending_site_days(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the site-days that the classifier in `output_dir` has ingested but not scored, and why each is pending."""
    trainer = _IncrementalTrainer(OutputFolder(spark, output_dir, "learning-stream"))
    waiting_for = F.when(F.col("n_mid").isNull(), "midday_readings").when(
        F.col("ready_on").isNull(), "forecast"
    )
    pending_df = trainer.days.read().filter(~_Progress.load(trainer.model).is_learned())
    return pending_df.select(
        *SITE_DAY_KEY, waiting_for.otherwise("end_of_step").alias("waiting_for")
    )


def stream_online_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    days_per_delivery: int = 365,
    first_day: date | None = None,
    end_day: date | None = None,
) -> DataFrame:
    """Replay stored telemetry and forecasts in arrival order through the classifier of `train_online_classifier`.

    No data follows the archive, so the remaining steps are flushed at the end.
    """
    tables = FleetTables(spark, data_dir)
    output = OutputFolder(spark, output_dir, "learning-stream")
    solar_channels = map(quoted, telemetry.pv_channels(tables.telemetry.columns))
    archive = {
        "telemetry": tables.telemetry.select(
            "site_id", "received_at", "dates", *solar_channels
        ),
        "forecasts": _select_daily_issues(tables.forecasts),
    }
    replay_archive(
        archive,
        days_per_delivery,
        output,
        lambda feed_tables: _run_online_classifier(
            feed_tables, tables.sites, output, None, first_day, end_day
        ),
    )

    trainer = _IncrementalTrainer(output)
    (last_step,) = trainer.days.read().agg(F.max("ready_on")).first()
    trainer.advance(
        _Progress.load(trainer.model),
        last_step and last_step + timedelta(days=1),
        LoadId("end of archive"),
    )
    return trainer.predictions.read()
