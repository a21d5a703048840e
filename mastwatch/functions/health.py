"""Service quality thresholds and standard aggregations of the network measures."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import avg, col, count, when

NETWORK_MEASURES = ("signal_strength", "call_drop_rate", "data_transfer_speed")

NETWORK_ISSUE = "Network Issue"
SERVICE_DISRUPTION = "Service Disruption"


@dataclass(frozen=True)
class AnomalyLimits:
    """Anomaly thresholds: signal (dBm) below ``weak_signal`` or a drop rate above ``high_drop_rate``."""

    weak_signal: float = -100.0
    high_drop_rate: float = 0.7

    def is_weak(self) -> Column:
        return col("signal_strength") < self.weak_signal

    def drops_calls(self) -> Column:
        return col("call_drop_rate") > self.high_drop_rate

    def is_anomalous(self) -> Column:
        return self.is_weak() | self.drops_calls()


@dataclass(frozen=True)
class TriageLimits:
    """Thresholds for classifying a complaint as a likely network issue or service disruption."""

    network_signal: float = -95.0
    network_drop_rate: float = 0.7
    disruption_drop_rate: float = 0.5

    def likely_complaint(self) -> Column:
        """Return the complaint type inferred from the measures, or null if no threshold is breached."""
        network_limits = AnomalyLimits(self.network_signal, self.network_drop_rate)
        is_disrupted = col("call_drop_rate") > self.disruption_drop_rate
        return when(network_limits.is_anomalous(), NETWORK_ISSUE).when(
            is_disrupted, SERVICE_DISRUPTION
        )


ANOMALY_LIMITS = AnomalyLimits()
TRIAGE_LIMITS = TriageLimits()


def means(*measures: str) -> list[Column]:
    """Return an ``avg_<measure>`` aggregate for each measure."""
    return [avg(measure).alias(f"avg_{measure}") for measure in measures]


def reading_count() -> Column:
    """Return an aggregate that counts the readings in each group."""
    return count("*").alias("reading_count")


def share_of(condition: Column) -> Column:
    """Return an aggregate for the fraction of rows in each group that satisfy ``condition``."""
    return avg(condition.cast("int"))


def has_scored_satisfaction() -> Column:
    """Check that the score is between 1 and 10. Producers use sentinel values, such as 0 and 99, for "no answer"."""
    return col("customer_satisfaction").between(1, 10)
