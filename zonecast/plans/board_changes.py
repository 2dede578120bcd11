"""Change feed of each station's board between consecutive polls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.functions.text import canonical_name
from zonecast.operators.ordering import successive_pairs


def board_change_feed(log: DataFrame) -> DataFrame:
    """Trains that appeared, left or changed their reported seconds between consecutive polls.

    A poll is a station's (event_at, run); consecutive polls come from a global
    ordering (no per-station window). A train is its (line, train number);
    repeated reports of one train in a poll keep the smallest seconds. The trains
    of a poll travel with it as one map, so neighbouring polls are compared row by row.
    change = 'appeared', 'left' or 'eta_changed'.
    """
    poll = ["station", "event_at", "dag_run_id"]
    train = F.struct("subway_id", "btrain_no")
    rows = log.select(canonical_name("statn_nm").alias("station"), *poll[1:], "subway_id", "btrain_no", "barvl_dt_sec")
    boards = (rows.repartition(*poll).groupBy(*poll, "subway_id", "btrain_no").agg(F.min("barvl_dt_sec").alias("eta")).groupBy(*poll)
              .agg(F.map_from_entries(F.collect_list(F.when(F.col("btrain_no").isNotNull(), F.struct(train, "eta")))).alias("trains"))
              .select("station", F.struct(*poll[1:]).alias("poll"), F.struct(*poll[1:], "trains").alias("board")))
    pairs = successive_pairs(boards, ["station"], "poll", "board")
    seen = F.array_union(F.map_keys("prev.trains"), F.map_keys("next.trains"))
    both = pairs.select("station", "prev", "next", F.explode(seen).alias("train"))
    eta = {side: F.element_at(F.col(f"{side}.trains"), F.col("train")) for side in ("prev", "next")}
    change = (F.when(~F.map_contains_key("prev.trains", F.col("train")), F.lit("appeared"))
              .when(~F.map_contains_key("next.trains", F.col("train")), F.lit("left"))
              .when(~eta["prev"].eqNullSafe(eta["next"]), F.lit("eta_changed")))
    return (both.select("station", F.col("prev.event_at").alias("prev_poll_at"), F.col("next.event_at").alias("poll_at"),
                        F.col("next.dag_run_id").alias("run_id"), "train.subway_id", "train.btrain_no",
                        change.alias("change"), eta["prev"].alias("prev_eta_s"), eta["next"].alias("eta_s"))
            .where(F.col("change").isNotNull()))
