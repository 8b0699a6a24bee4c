"""Throttle notifications to at most one per sensor and alert type within a cooldown period."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lag,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from gaugeflow.functions.instants import HOUR, to_micros, shift_time
from gaugeflow.operators.alerts import detect_alerts
from gaugeflow.operators.messages import filter_valid, validate_readings
from gaugeflow.runtime import materialized
from gaugeflow.schemas import MESSAGE_ID_COLUMNS, column_names
from gaugeflow.skewsafe.series import Series
from gaugeflow.skewsafe.throttle import throttle
from gaugeflow.sources.batch_log import BatchLog, empty_dataframe
from gaugeflow.sources.batch_state import BatchState
from gaugeflow.sources.rules import read_rules
from gaugeflow.streaming.base import BatchOutput, FolderJob

_KEY_COLUMNS = ["sensor_id", "alert_type"]
_ALERT_SCHEMA = (
    "msg_partition BIGINT, msg_offset BIGINT, sensor_id STRING, alert_type STRING, "
    "broker_time TIMESTAMP, value DOUBLE"
)
_NOTIFICATION_SCHEMA = f"{_ALERT_SCHEMA}, suppressed_before BIGINT"
_COOLDOWN_SCHEMA = (
    "sensor_id STRING, alert_type STRING, notified_at TIMESTAMP, suppressed BIGINT, "
    "alerted_at TIMESTAMP"
)


@dataclass(frozen=True, kw_only=True)
class CooldownJob(FolderJob):
    """Notifies on the first alert, then on each at least ``cooldown`` after the last notification.

    Timing uses broker timestamps. Suppressed alerts do not extend the cooldown; their count is
    reported in the next notification. Notifications are written to ``output``.

    An out-of-order alert rolls its sensor's state back to its timestamp. Any notifications this
    invalidates are retracted, so the result does not depend on batch order.
    """

    rules_path: str | None = None
    cooldown: timedelta = HOUR

    @property
    def notifications(self) -> BatchLog:
        """The notification changelog: ``change`` is 1 for an insert and -1 for a retraction."""
        return BatchLog(
            self.output, f"{_NOTIFICATION_SCHEMA}, change INT", "broker_time"
        )

    def outputs(self) -> Sequence[BatchOutput]:
        return (self.notifications,)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state = BatchState(f"{self.checkpoint}/cooldowns", _COOLDOWN_SCHEMA)
        rules = read_rules(spark, self.rules_path)
        detected_alerts = detect_alerts(filter_valid(validate_readings(batch)), rules)
        self._alerts.append(detected_alerts, batch_id)
        new_alerts = self._alerts.read_batches(spark, batch_id)
        previous_state = state.after(spark, batch_id - 1)
        restored_state, alerts, invalidated = self._rewound(
            previous_state, new_alerts, batch_id
        )
        alerts_by_time = alerts.groupBy(
            *_KEY_COLUMNS, unix_micros("broker_time").alias("at")
        ).agg(
            count("*").alias("alerts"),
            F.min(struct(*MESSAGE_ID_COLUMNS, "value")).alias("first"),
        )
        with (
            materialized(restored_state, "cooldowns") as cooldowns,
            materialized(alerts_by_time, "instants") as alert_groups,
            materialized(
                self._notify(alert_groups, cooldowns), "notifications"
            ) as notifications,
        ):
            state.write(
                _update_cooldowns(cooldowns, alert_groups, notifications), batch_id
            )
            retractions = invalidated.withColumn("change", lit(-1))
            changes = notifications.withColumn("change", lit(1)).unionByName(
                retractions
            )
            self.notifications.append(_compute_net_notifications(changes), batch_id)

    def result(self, spark: SparkSession) -> DataFrame:
        return _compute_net_notifications(self.notifications.read(spark)).drop("change")

    @property
    def _alerts(self) -> BatchLog:
        return BatchLog(f"{self.checkpoint}/alerts", _ALERT_SCHEMA, "broker_time")

    def _rewound(
        self, cooldowns: DataFrame, new_alerts: DataFrame, batch_id: int
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Roll each key's cooldown state back to just before its earliest new alert.

        Return the restored state, the alerts to process and the notifications to retract.
        """
        spark = new_alerts.sparkSession
        time = col("broker_time")
        since = col("since")
        first_alert_times = new_alerts.groupBy(*_KEY_COLUMNS).agg(
            F.min(time).alias("since")
        )
        late_keys = first_alert_times.join(cooldowns, _KEY_COLUMNS).filter(
            since <= col("alerted_at")
        )
        earliest_micros = late_keys.agg(F.min(unix_micros(since))).first()[0]
        if earliest_micros is None:
            return cooldowns, new_alerts, empty_dataframe(spark, _NOTIFICATION_SCHEMA)

        lookback_start = timestamp_micros(
            lit(earliest_micros - to_micros(self.cooldown))
        )
        alerts, changes = (
            log.read_since(spark, lookback_start).filter(col("batch_id") < batch_id)
            for log in (self._alerts, self.notifications)
        )
        alerts = (
            alerts.join(late_keys, _KEY_COLUMNS)
            .filter(time >= since)
            .select(*new_alerts.columns)
        )
        notifications = _compute_net_notifications(changes).join(
            late_keys, _KEY_COLUMNS
        )
        # A notification before the lookback window is equivalent to one whose cooldown just expired.
        restored_state = _aggregate_cooldowns(
            cooldowns.join(late_keys.select(*_KEY_COLUMNS), _KEY_COLUMNS, "left_anti"),
            late_keys.withColumn("notified_at", shift_time(since, -self.cooldown)),
            alerts.withColumn("suppressed", lit(-1)),
            notifications.select(
                *_KEY_COLUMNS,
                when(time < since, time).alias("notified_at"),
                when(time >= since, col("suppressed_before") + 1).alias("suppressed"),
            ),
        )
        invalidated = notifications.filter(time >= since).select(
            *column_names(_NOTIFICATION_SCHEMA)
        )
        return restored_state, new_alerts.unionByName(alerts), invalidated

    def _notify(self, alert_groups: DataFrame, cooldowns: DataFrame) -> DataFrame:
        """Compute notifications from a batch's alerts, already grouped by key and timestamp.

        Alerts are numbered from 1 per key, and the previous notification is numbered with its
        negated suppressed count. The gap between the numbers of consecutive notifications then
        gives the count of alerts suppressed between them.
        """
        ranked = Series.of(alert_groups, _KEY_COLUMNS, ["at"]).with_rank("alerts").rows
        numbered = ranked.withColumn("number", col("rank") - col("alerts") + 1)
        last_sent = cooldowns.select(
            *_KEY_COLUMNS,
            unix_micros("notified_at").alias("at"),
            (-col("suppressed")).alias("number"),
        )
        join_keys = [*_KEY_COLUMNS, "at"]
        candidates = alert_groups.select(*join_keys, lit(False).alias("resumes"))
        seed_rows = last_sent.select(*join_keys, lit(True).alias("resumes"))
        accepted = throttle(
            candidates.unionByName(seed_rows), _KEY_COLUMNS, self.cooldown
        )
        notifications = numbered.join(
            accepted.join(last_sent, join_keys, "left_anti"), join_keys
        )
        # This window has at most one row per key per cooldown period.
        previous_number = lag("number", default=0).over(
            Window.partitionBy(*_KEY_COLUMNS).orderBy("at")
        )
        return (
            notifications.unionByName(last_sent, allowMissingColumns=True)
            .withColumn("suppressed_before", col("number") - previous_number - 1)
            .withColumn("broker_time", timestamp_micros("at"))
            .filter(isnotnull("first"))
            .select(*_KEY_COLUMNS, "first.*", "broker_time", "suppressed_before")
        )


def _update_cooldowns(
    cooldowns: DataFrame, alert_groups: DataFrame, notifications: DataFrame
) -> DataFrame:
    """Return the updated state. Alerts count as suppressed until a notification reports them."""
    alert_deltas = alert_groups.select(
        *_KEY_COLUMNS,
        col("alerts").alias("suppressed"),
        timestamp_micros("at").alias("alerted_at"),
    )
    notification_deltas = notifications.select(
        *_KEY_COLUMNS,
        col("broker_time").alias("notified_at"),
        (-1 - col("suppressed_before")).alias("suppressed"),
    )
    return _aggregate_cooldowns(cooldowns, alert_deltas, notification_deltas)


def _aggregate_cooldowns(cooldowns: DataFrame, *deltas: DataFrame) -> DataFrame:
    for delta in deltas:
        cooldowns = cooldowns.unionByName(delta, allowMissingColumns=True)
    return cooldowns.groupBy(*_KEY_COLUMNS).agg(
        F.max("notified_at").alias("notified_at"),
        F.sum("suppressed").alias("suppressed"),
        F.max("alerted_at").alias("alerted_at"),
    )


def _compute_net_notifications(changes: DataFrame) -> DataFrame:
    """Return the notifications with a nonzero net ``change``."""
    net_change = F.sum("change").cast("int").alias("change")
    return (
        changes.groupBy(*column_names(_NOTIFICATION_SCHEMA))
        .agg(net_change)
        .filter("change <> 0")
    )
