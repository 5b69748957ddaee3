"""Daily labels, updated incrementally from new readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliomark.operators import labels
from heliomark.operators.labels import DEFAULT_RULE, LabelRule
from heliomark.schemas import SITE_DAY_KEY
from heliomark.session import cached, checkpoint_table
from heliomark.sources.outputs import OutputFolder
from heliomark.sources.versioned import LoadId, VersionedTable


def _site_peaks(rows: DataFrame) -> DataFrame:
    return rows.groupBy("site_id").agg(F.max("site_peak").alias("site_peak"))


class LabelStore:
    """Maintains the `labels` table and the two it is derived from: daily totals (`days`) and site peaks (`peaks`).

    The totals summarize earlier readings, so those never need to be reread.
    """

    def __init__(self, folder: OutputFolder, rule: LabelRule = DEFAULT_RULE):
        folder.pin_settings("labels", rule=rule)
        self.rule = rule
        self.labels = VersionedTable(folder, "labels", "date")
        self._days = VersionedTable(folder, "days", "date")
        self._peaks = VersionedTable(folder, "peaks", "site_id")

    def absorb(self, readings: DataFrame, load: LoadId) -> None:
        """Ingest a batch of complete readings. Idempotent per `load`.

        Relabels the days in the batch, plus every day of any site whose peak increased. Peaks are
        committed last, so retrying an interrupted run detects the same peak increases and
        updates the remaining tables.
        """
        if self._peaks.has(load):
            return
        if incomplete_loads := [
            other
            for other in self._days.loads
            if other != load and not self._peaks.has(other)
        ]:
            raise RuntimeError(
                f"{incomplete_loads[0]} was stopped part-way; repeat it before {load}"
            )
        with cached(
            labels.aggregate_daily_totals(
                labels.filter_to_date_range(readings, self.rule), self.rule.midday
            )
        ) as new_totals:
            new_peaks = _site_peaks(new_totals.withColumnRenamed("peak_w", "site_peak"))
            self._days.merge(new_totals, labels.add_up, load)
            if self._peaks.exists:
                old_peaks = self._peaks.matching(new_peaks.select("site_id"))
                stale_days = self._stale_days(new_totals, new_peaks, old_peaks)
                self.labels.upsert(
                    self._labeled(
                        stale_days, _site_peaks(old_peaks.unionByName(new_peaks))
                    ),
                    load,
                )
            else:
                self.labels.upsert(self._labeled(new_totals, new_peaks), load)
            self._peaks.merge(new_peaks, _site_peaks, load)

    def _stale_days(
        self, new_totals: DataFrame, new_peaks: DataFrame, old_peaks: DataFrame
    ) -> DataFrame:
        """Return the totals for days with new readings, and for all days of sites whose peak increased."""
        updated_days = self._days.matching(new_totals.select(*SITE_DAY_KEY))
        joined_peaks = new_peaks.join(
            old_peaks.withColumnRenamed("site_peak", "old_peak"), "site_id"
        )
        new_peak_sites = checkpoint_table(
            joined_peaks.filter(F.col("site_peak") > F.col("old_peak")).select(
                "site_id"
            )
        )
        if new_peak_sites.isEmpty():
            return updated_days
        new_peak_site_days = self._days.read().join(
            new_peak_sites, "site_id", "left_semi"
        )
        return updated_days.join(new_peak_sites, "site_id", "left_anti").unionByName(
            new_peak_site_days
        )

    def _labeled(self, daily_totals: DataFrame, peaks: DataFrame) -> DataFrame:
        return (
            daily_totals.filter(F.col("n_mid") > 0)
            .join(peaks, "site_id")
            .select(
                *SITE_DAY_KEY,
                "n_mid",
                labels.mean_mid_day().alias("mean_mid_day"),
                "site_peak",
            )
            .withColumn(
                "pv_labeled", self.rule.label(F.col("mean_mid_day"), F.col("site_peak"))
            )
        )
