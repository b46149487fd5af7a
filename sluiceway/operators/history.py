"""Validity intervals (SCD Type 2) built from timestamped observations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from sluiceway.operators.groups import Groups


def build_validity_intervals(
    observations: Groups, time_col: str, attributes: Sequence[str]
) -> DataFrame:
    """Return one row per interval during which a key's attributes were unchanged.

    `valid_to` is exclusive, and null for the current interval. Attribute comparison is null-safe.
    Each key must have at most one observation per timestamp.
    """
    timestamp = col(time_col)
    state = struct(*attributes)
    observation = struct(timestamp, state.alias("state"))
    changes = (
        observations.with_running("_previous", F.max, observation, order=timestamp)
        .where(~state.eqNullSafe(col("_previous.state")))
        .with_running("valid_to", F.min, timestamp, order=timestamp.desc())
    )
    return changes.rows().select(
        *observations.keys, timestamp.alias("valid_from"), "valid_to", *attributes
    )
