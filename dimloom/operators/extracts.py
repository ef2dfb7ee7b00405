"""Timespan facts from full extracts.

A source that sends everything it knows each time says nothing when something
ends: it is missing from the next extract.  What an entity holds is therefore
read from the extracts that name it and from the first one that doesn't.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimloom.operators.sequence import dealt
from dimloom.specs import FactSpec


def merge_extracts(stored: DataFrame | None, extracts: DataFrame, landings: DataFrame, last: Column, spec: FactSpec, value: str) -> tuple[DataFrame, DataFrame]:
    """The periods in which each entity held one ``value``, and what was skipped.

    ``extracts`` has the entity's columns, ``value`` and ``landed_at``;
    ``landings`` lists the landed_at of all extracts to merge, also of those
    without rows.  ``stored`` holds the periods up to the extract of ``last``,
    before all others, from which open ones go on.  NULL is a value like others.

    An entity with several different values in one extract is skipped in it:
    what it held before goes on.  Extracts merged one by one or together give
    the same periods.  Groups are at most one row for each entity and extract.
    """
    entity, start = list(spec.entity), spec.start
    held = F.struct(value)
    seen = (dealt(extracts, extracts.count(), *entity).groupBy(*entity, "landed_at").agg(F.min(held).alias("held"), F.max(held).alias("_other"))
            .select(*entity, "landed_at", "held", F.col("held").eqNullSafe(F.col("_other")).alias("_single"), F.lit(None).cast("timestamp_ntz").alias("_since")))
    skipped = seen.where(~F.col("_single")).select(*entity, "landed_at")
    landings = landings.select("landed_at").distinct()
    if stored is not None:
        seen = seen.unionByName(stored.where("end_ts is null").select(*entity, last.alias("landed_at"), held.alias("held"), F.lit(True).alias("_single"), F.col(start).alias("_since")))
        landings = landings.unionByName(landings.sparkSession.range(1).select(last.alias("landed_at")))
    following = landings.select("landed_at", F.lead("landed_at").over(Window.orderBy("landed_at")).alias("_following"))

    by_entity = Window.partitionBy(*entity)
    next_seen = F.lead("landed_at").over(by_entity.orderBy("landed_at"))
    missing = F.col("_following").isNotNull() & (F.col("_next").isNull() | (F.col("_next") > F.col("_following")))
    told = F.when(F.col("_single"), F.struct(F.coalesce("_since", "landed_at").alias("at"), F.col("held")))
    ended = F.when(missing, F.struct(F.col("_following").alias("at"), F.lit(None).cast(seen.schema["held"].dataType).alias("held")))
    events = seen.join(F.broadcast(following), "landed_at").withColumn("_next", next_seen).select(*entity, F.explode(F.array_compact(F.array(told, ended))).alias("_event")).select(*entity, "_event.*")
    changes = events.withColumn("_before", F.lag("held").over(by_entity.orderBy("at"))).where(~F.col("held").eqNullSafe(F.col("_before")))
    periods = (changes.withColumn("end_ts", F.lead("at").over(by_entity.orderBy("at"))).where(F.col("held").isNotNull())
               .select(*entity, F.col("at").alias(start), f"held.{value}", "end_ts"))
    if stored is not None:
        periods = periods.unionByName(stored.where("end_ts is not null").select(*periods.columns))
    return periods.withColumn("is_current", F.lead(start).over(by_entity.orderBy(start)).isNull()), skipped
