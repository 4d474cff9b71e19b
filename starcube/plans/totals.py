"""Stored totals of the cube for every pair of a date level and a provider level.

Each delivery adds sums and counts of its own fact rows, so neither earlier
facts nor earlier totals are read or rewritten.  Totals are stored in one folder
per pair of levels, and a report reads only the folder of its pair.  A load is
one commit that also lists its deliveries, so a load that is repeated, or
started again after a stop, counts once.  Loads must not run at the same time.

Means are kept as sums of doubles: how the facts were split into loads can
show in their last digits, and in nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.operators.cube import rollup_groups, rollup_groups_within
from starcube.session import materialize
from starcube.sources.store import TableSet

DATE_LEVELS = {"day": ["year", "month", "day"], "month": ["year", "month"], "year": ["year"], "all": []}
PROVIDER_LEVELS = {"station": ["country", "state", "city", "locality", "station", "network_name"],
                   "locality": ["country", "state", "city", "locality"], "city": ["country", "state", "city"],
                   "state": ["country", "state"], "country": ["country"], "all": []}
COLUMNS = DATE_LEVELS["day"] + PROVIDER_LEVELS["station"]

# Finest totals that one task rolls up; it holds a few times as many rows of all levels in memory.
ROWS_PER_TASK = 100_000

_MEANS = ["delta", "sampling_rate", "calibration"]
_PARTS = ["fact_rows", "total_size", "total_npts", *[f"{part}_{name}" for name in _MEANS for part in ("sum", "n")]]

_STORED = ", ".join([*[f"{c} {'int' if c in DATE_LEVELS['day'] else 'string'}" for c in COLUMNS],
                     *[f"{part} {'double' if part.startswith('sum_') else 'long'}" for part in _PARTS],
                     "date_level string", "provider_level string"])


def add_deliveries(store: TableSet, rows: DataFrame) -> bool:
    """Add the fact rows of new deliveries to the stored totals.

    ``rows`` has the attributes and measures of the cube and ``delivery``, the
    delivery each row came with.  Deliveries that were added before are left out.
    Returns False, and stores nothing, if no row is new.
    """
    added = store.read_all("deliveries")
    if added is not None:
        added = added.select(F.col("delivery").alias("added"))
        rows = rows.join(added, F.col("delivery").eqNullSafe(F.col("added")), "left_anti")
    parts = [F.count("*").alias("fact_rows"), F.sum("size").cast("bigint").alias("total_size"), F.sum("npts").cast("bigint").alias("total_npts")]
    for name in _MEANS:
        parts += [F.sum(name).alias(f"sum_{name}"), F.count(name).alias(f"n_{name}")]
    finest = materialize(rows.groupBy("delivery", *COLUMNS).agg(*parts), "delivered-totals")
    finest_rows = finest.count()
    if not finest_rows:
        return False
    run = store.new_run()
    store.write(run, "totals", _rolled_up(finest, 1 + finest_rows // ROWS_PER_TASK), ["level"])
    store.write(run, "deliveries", finest.select("delivery").distinct())
    store.commit(run, tables=["totals", "deliveries"])
    return True


def _rolled_up(finest: DataFrame, tasks: int) -> DataFrame:
    """Totals of every pair of levels.

    Cities and what lies in them have nearly as many totals as there are finest ones.  These are
    brought together by city once, and rolled up there.  States and countries have few totals, so
    each task sums most of theirs before anything is shuffled.  Totals of one place are
    stored side by side, which makes files, and the shuffle of a report, smaller.
    """
    pairs = {f"{date}-{provider}": by_date + by_provider
             for date, by_date in DATE_LEVELS.items() for provider, by_provider in PROVIDER_LEVELS.items()}
    in_city = {pair: group for pair, group in pairs.items() if "city" in group}
    above = {pair: group for pair, group in pairs.items() if pair not in in_city}
    sums, city = [F.sum(part).alias(part) for part in _PARTS], PROVIDER_LEVELS["city"]
    totals = (rollup_groups_within(finest.drop("delivery").repartition(tasks, *city), city, COLUMNS, in_city, sums)
              .unionByName(rollup_groups(finest, COLUMNS, above, sums)))
    return totals.withColumns({"date_level": F.split_part("level", F.lit("-"), F.lit(1)), "provider_level": F.split_part("level", F.lit("-"), F.lit(2))}
                              ).sortWithinPartitions("level", *PROVIDER_LEVELS["station"], *DATE_LEVELS["day"])


def stored_totals(store: TableSet, date_level: str | None = None, provider_level: str | None = None) -> DataFrame:
    """The measures per group of the given levels (all levels if None), from stored totals alone."""
    dates, providers = ([level] if level else list(levels) for level, levels in ((date_level, DATE_LEVELS), (provider_level, PROVIDER_LEVELS)))
    folders = [f"{store.table_path(load.run_id, 'totals')}/level={date}-{provider}"
               for load in store.commits() for date in dates for provider in providers]
    totals = store.spark.read.schema(_STORED).parquet(*folders) if folders else store.spark.createDataFrame([], _STORED)
    group = ["date_level", "provider_level", *COLUMNS]
    # A group occurs once in a load, so summing before the shuffle would only fill memory.
    summed = totals.repartition(*group).groupBy(*group).agg(*[F.sum(part).alias(part) for part in _PARTS])
    means = [F.try_divide(f"sum_{name}", f"n_{name}").alias(f"avg_{name}") for name in _MEANS]
    return summed.select("date_level", "provider_level", *COLUMNS, "fact_rows", "total_size", "total_npts", *means)
