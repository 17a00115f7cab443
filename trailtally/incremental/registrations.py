"""Incremental processing of completed and abandoned registrations."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from trailtally.functions.clock import utc_date
from trailtally.incremental.touched import AffectedDateRanges, filter_new_rows
from trailtally.operators.acquisition import (
    FORM_TIMEOUT,
    form_outcomes,
    form_steps,
    registrations,
)
from trailtally.operators.keyed import build_key_filter
from trailtally.sources.store import KeyedTable, StoredTable
from trailtally.workspace import checkpoint_eagerly


class Registrations:
    """Maintains registrations labelled with their acquisition channel, deduplicated across batches."""

    COLUMNS = (
        "event_id",
        "ecid",
        "registration_ts",
        "utm_campaign",
        "acquisition_channel",
    )

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self.registrations = StoredTable(
            spark, f"{base_path}/registrations", sort_by=["registration_ts", "ecid"]
        )

    def apply(self, events: DataFrame, batch_id: str) -> None:
        """Append the registrations in ``events`` that have not been published yet."""
        if self.registrations.has_batch(batch_id):
            return
        registrations_df = registrations(events).select(*self.COLUMNS).distinct()
        if self.registrations.exists():
            registrations_df = filter_new_rows(
                registrations_df, self.read(), self.COLUMNS, timestamp="registration_ts"
            )
        self.registrations.append(registrations_df, batch_id)

    def read(self) -> DataFrame:
        """Return the published registrations."""
        return self.registrations.read()


class AbandonedRegistrations:
    """Tracks sign-up form outcomes. A form counts as abandoned until a completion within the timeout is matched."""

    def __init__(
        self, spark: SparkSession, base_path: str, timeout: timedelta = FORM_TIMEOUT
    ) -> None:
        self.steps = StoredTable(
            spark, f"{base_path}/form_steps", sort_by=["event_ts", "ecid"]
        )
        self.outcomes = KeyedTable(
            spark, f"{base_path}/outcomes", ["started_at", "ecid"]
        )
        self._timeout = timeout

    def apply(self, events: DataFrame, batch_id: str) -> None:
        """Upsert outcomes for new form starts and for stored starts that may match a new completion."""
        if self.outcomes.has_batch(batch_id):
            return
        self.steps.append(form_steps(events), batch_id)
        new_steps = self.steps.read_batch(batch_id)
        outcomes = (
            self._rematched(new_steps)
            if self.outcomes.exists()
            else form_outcomes(new_steps, self._timeout)
        )
        self.outcomes.upsert(outcomes, batch_id)

    def read(self) -> DataFrame:
        """Return the form starts and their outcomes."""
        return self.outcomes.read()

    def _rematched(self, new_steps: DataFrame) -> DataFrame:
        affected_dates = AffectedDateRanges(new_steps, utc_date("event_ts"))
        # A start within one timeout of the batch may have its completion up to two timeouts from the batch.
        candidate_steps = self.steps.read().filter(
            affected_dates.overlap("event_ts", margin=2 * self._timeout)
        )
        steps = checkpoint_eagerly(
            candidate_steps.transform(build_key_filter(new_steps, ["ecid"])).distinct()
        )
        return form_outcomes(steps, self._timeout).filter(
            affected_dates.overlap("started_at", margin=self._timeout)
        )
