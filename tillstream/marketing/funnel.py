"""Device conversion funnel per marketing channel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillstream.functions.events import has
from tillstream.functions.text import equals
from tillstream.operators.funnels import compute_funnel
from tillstream.plans.lineage import materialize

# Maps each funnel step's output column to the behavior that completes the step.
FUNNEL_STEPS = {
    "reached": "view",
    "downloaded": "download",
    "installed": "install",
    "uninstalled": "uninstall",
}


def compute_channel_funnel(events: DataFrame) -> DataFrame:
    """Count the devices that view, download, install and uninstall, by first-view channel.

    Steps after the first view may occur on any channel.
    """
    valid_events = materialize(
        events.filter(has("user_id", "channel", "ts")).distinct()
    )
    step_conditions = {
        name: equals("behavior", behavior) for name, behavior in FUNNEL_STEPS.items()
    }
    return compute_funnel(
        valid_events, ["user_id"], col("ts"), step_conditions, by="channel"
    )
