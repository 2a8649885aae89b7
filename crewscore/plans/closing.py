"""Close a completed week by finalizing its scores and advancing the active week."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, lit, make_dt_interval, when

from crewscore.functions.dates import time_literal
from crewscore.model.policy import DEFAULT_POLICY, Policy
from crewscore.operators.scoring import SCORECARD_COLUMNS
from crewscore.plans.scorecards import score_active_week
from crewscore.sources.tables import ACTIVE_SLOT
from crewscore.sources.warehouse import Snapshot, Warehouse

FINAL_TABLE = "final_scorecards"


def close_week(
    warehouse: Warehouse, as_of: datetime, policy: Policy = DEFAULT_POLICY
) -> Snapshot:
    """Finalize the active week's scorecard and advance to the week of ``as_of``, if that week is later.

    Otherwise this is a no-op, so the job is idempotent. Both writes are committed atomically, and no other
    job writes to the final scorecards. The roster is not carried over.
    """
    monday = as_of.date() - timedelta(days=as_of.weekday())
    active_start = warehouse.snapshot().active_week().week_start_date
    if active_start is not None and active_start < monday:
        with warehouse.update() as txn:
            txn.append(
                FINAL_TABLE,
                score_active_week(txn, policy).select(*SCORECARD_COLUMNS),
                by="week_key",
            )
            txn.write(
                "week_config",
                _advance_active_week(
                    txn.read("week_config"), (monday - active_start).days, as_of
                ),
            )
    return warehouse.snapshot()


def _advance_active_week(settings: DataFrame, days: int, as_of: datetime) -> DataFrame:
    shift = make_dt_interval(lit(days))
    changes = {
        "week_key": lit(f"{as_of:%G-W%V}"),
        "week_start_date": date_add("week_start_date", days),
        "window_start_ts": col("window_start_ts") + shift,
        "window_end_ts": col("window_end_ts") + shift,
        "updated_at": time_literal(as_of),
    }
    is_active = col("slot") == ACTIVE_SLOT
    return settings.withColumns(
        {
            name: when(is_active, new).otherwise(col(name))
            for name, new in changes.items()
        }
    )
