"""Which recommended actions to take with a limited total effort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlens.operators.ordering import with_group_positions

EFFORT = {"low": 1, "medium": 2, "high": 3}
KIND = ["effort", "value_usd", "ranking_score"]


def budgeted_actions(actions: DataFrame, limit: int | None = None) -> DataFrame:
    """The actions that save most money within a total effort of ``limit``.

    ``actions`` has ``difficulty``, ``usd_low``, ``usd_high`` and ``ranking_score`` per building and
    action.  Without ``limit`` there is one unit of effort per building with actions.

    Actions are taken by value for effort until the next one does not fit, so the chosen value
    is less than one action's short of the best possible.  Actions of equal effort, value and score
    are one kind.  There are no more kinds than catalog entries and grades allow, so the threshold is
    found on their sums; only the kind at the threshold is divided, by position.
    """
    effort = F.create_map(*[F.lit(x) for pair in EFFORT.items() for x in pair])[F.col("difficulty")]
    candidates = actions.select("building_id", "recommendation_code", F.col("ranking_score"), effort.alias("effort"), ((F.col("usd_low") + F.col("usd_high")) / 2).alias("value_usd"))
    if limit is None:
        limit = candidates.select("building_id").distinct().count()
    best_first = Window.orderBy(F.desc(F.col("value_usd") / F.col("effort")), "effort", F.desc("ranking_score"))
    kinds = candidates.groupBy(*KIND).agg(F.count(F.lit(1)).alias("n"))
    before = F.coalesce(F.sum(F.col("n") * F.col("effort")).over(best_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    kinds = kinds.withColumn("room", F.floor((F.lit(limit) - before) / F.col("effort"))).where("room > 0")
    # A kind that is cut short ends the choice: nothing after it is taken.
    cut = F.max(F.col("room") < F.col("n")).over(best_first.rowsBetween(Window.unboundedPreceding, -1))
    kinds = kinds.where("value_usd > 0").withColumn("ended", F.coalesce(cut, F.lit(False))).where("NOT ended")
    chosen = candidates.join(F.broadcast(kinds.select(*KIND, "n", "room")), KIND)
    divided = with_group_positions(chosen.where("n > room"), KIND, ["building_id", "recommendation_code"]).where(F.col("position") < F.col("room"))
    columns = ["building_id", "recommendation_code", "ranking_score", "effort", "value_usd"]
    return chosen.where("n <= room").select(columns).unionByName(divided.select(columns))
