"""Global row positions and the labels that depend on them.

Status, licence, permission and collection labels are assigned by a row's
zero-based position among all n fact rows in a fixed order.  A window over
the whole table would send every row to one task, so positions are numbered
the way a distributed zip-with-index works:

1. sort by the order (a range-partitioned shuffle, balanced by sampling);
2. tag each row with its partition and its index inside the partition, and
   write that to the shared folder so a lost executor cannot renumber it;
3. count rows per partition - one small row per partition - and turn the
   counts into start offsets with a window over that tiny table;
4. join the offsets back with a broadcast, which is bounded by the number of
   partitions, not by the data.

The total n comes from the same tiny table, so no value goes through the
driver.

Labels alone need no numbering: they change at a few positions only.
:func:`with_band_starts` finds the rows at these positions by sampling and
counting, which narrows the place of each until it holds few rows, and compares
every row with them.  Nothing is sorted but those few rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starcube.operators.dimensions import (
    COLLECTION_BANDS, LICENCE_CC, LICENCE_MIT, STATUS_ACTIVE, STATUS_DELETED,
)
from starcube.session import materialize

# Fact rows are numbered in this order, ascending with nulls first.
FACT_ORDER = ["filename", "start_ts", "valid_from", "valid_to", "network_name",
              "latitude", "longitude", "altitude", "calib", "npts"]

# Default label parameters: tail lengths and band limits.
STATUS_TAIL = 10
LICENCE_TAIL = 50
BAND_LIMITS = (6000, 12000)

# What tells rows apart that the fact's order leaves tied, so that repeated builds label them alike.
TIE_ORDER = ["end_ts", "delta", "sampling_rate", "received_at", "station", "network", "row_id"]

ROWS_TO_SORT, SAMPLED_ROWS = 100_000, 4_096

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def with_positions(df: DataFrame, order: list[str], position: str = "position", total: str = "n",
                   keep: list[str] | None = None) -> DataFrame:
    """Add a dense zero-based ``position`` in ``order`` and the row count ``total`` to the columns ``keep`` (default: all)."""
    kept = keep or df.columns
    df = df.select(*dict.fromkeys([*kept, *order]))
    sort_keys = [F.col(c).asc_nulls_first() for c in order]
    tagged = materialize(df.sort(*sort_keys).select(*kept)
                         .withColumn("_part", F.spark_partition_id())
                         .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))),
                         "positions")
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    every = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"),
        F.sum("_rows").over(every).alias(total),
    )
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(position, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_part", "_local", "_offset"))


def order_key(df: DataFrame, order: list[str]) -> Column:
    """The columns of ``order`` as one comparable value, nulls lowest; instants and dates are numbers in it."""
    as_number = {"timestamp": F.unix_micros, "date": F.unix_date}
    kinds = dict(df.dtypes)
    return F.struct(*[as_number.get(kinds[c], lambda column: column)(F.col(c)).alias(c) for c in order])


def _key_literal(key: Row, kind: T.StructType) -> Column:
    return F.struct(*[F.lit(key[f.name]).cast(f.dataType).alias(f.name) for f in kind.fields])


def keys_at(df: DataFrame, order: list[str], ranks: list[int], total: int) -> dict[int, Column]:
    """The order keys of the rows at some zero-based ranks among the ``total`` rows of ``df``, without sorting it.

    The keys of a sample enclose each rank between two keys; counting the rows
    up to them gives the exact ranks of both.  That is repeated in between until
    few rows are left, which are sorted.  Keys must be distinct.
    """
    keys = df.select(order_key(df, order).alias("key"))
    kind = keys.schema["key"].dataType
    up_to = lambda key: F.col("key") <= _key_literal(key, kind)
    places = {rank: (None, None, 0, total) for rank in ranks}  # after, up to, rows up to ``after``, rows in between

    def between(after: Row | None, last: Row | None) -> DataFrame:
        rows = keys if after is None else keys.filter(~up_to(after))
        return rows if last is None else rows.filter(up_to(last))

    while large := {place for place in places.values() if place[3] > ROWS_TO_SORT}:
        for after, last, before, size in large:
            sample = sorted_sample(between(after, last), size)
            inside = [rank for rank, place in places.items() if place == (after, last, before, size)]
            cuts = []
            for rank in inside:
                share = (rank - before) / size
                middle, margin = share * len(sample), 2 + 4 * (len(sample) * share * (1 - share)) ** 0.5
                cuts += [k for k in (int(middle - margin), int(middle + margin)) if 0 <= k < len(sample)]
            cuts = [sample[k] for k in sorted(set(cuts))]
            counts = between(after, last).agg(F.count("*"), *[F.count_if(up_to(cut)) for cut in cuts]).first()[1:]
            edges = [(after, 0), *zip(cuts, counts), (last, size)]
            for rank in inside:
                k = next(k for k in range(1, len(edges)) if rank - before < edges[k][1])
                places[rank] = (edges[k - 1][0], edges[k][0], before + edges[k - 1][1], edges[k][1] - edges[k - 1][1])
    found = {}
    for rank, (after, last, before, _) in places.items():
        found[rank] = _key_literal(between(after, last).sort("key").offset(rank - before).first()["key"], kind)
    return found


def sorted_sample(keys: DataFrame, size: int) -> list[Row]:
    """About SAMPLED_ROWS of the ``size`` keys, in order."""
    return [row["key"] for row in keys.sample(min(1.0, SAMPLED_ROWS / size), seed=size % 1_000_003).sort("key").collect()]


def band_starts(df: DataFrame, order: list[str], starts: Callable[[int], list[int]]) -> tuple[Column, Column]:
    """For rows with the columns of ``order``, the last of ``starts(n)`` that their place among the n rows of ``df`` has reached (0 before all), and n.

    Labels that change at these positions only are the same as from exact ones.
    """
    total = df.count()
    inner = sorted({start for start in starts(total) if 0 < start < total})
    keys = keys_at(df, order, inner, total)
    own, position = order_key(df, order), F.lit(0)
    for start in inner:
        position = F.when(own >= keys[start], F.lit(start)).otherwise(position)
    return position.cast("bigint"), F.lit(total).cast("bigint")


def with_band_starts(df: DataFrame, order: list[str], starts: Callable[[int], list[int]]) -> DataFrame:
    """``df`` with ``position`` and ``n`` as :func:`band_starts` gives them."""
    position, total = band_starts(df, order, starts)
    return df.withColumns({"position": position, "n": total})


def label_starts(total: int, status_tail: int = STATUS_TAIL, licence_tail: int = LICENCE_TAIL,
                 limits: tuple[int, int] = BAND_LIMITS) -> list[int]:
    """The positions at which a label changes."""
    return [*limits, total - licence_tail, total - status_tail]


def status_label(position: Column, n: Column, tail: int = STATUS_TAIL) -> Column:
    """'apagado' (deleted) for the last ``tail`` positions, 'ativo' before them."""
    return F.when(position >= n - F.lit(tail), F.lit(STATUS_DELETED)).otherwise(F.lit(STATUS_ACTIVE))


def licence_label(position: Column, n: Column, tail: int = LICENCE_TAIL) -> Column:
    """MIT for the last ``tail`` positions, Creative Commons before them."""
    return F.when(position >= n - F.lit(tail), F.lit(LICENCE_MIT)).otherwise(F.lit(LICENCE_CC))


def band(position: Column, limits: tuple[int, int], values: tuple) -> Column:
    """Pick ``values[0]`` below the first limit, ``values[1]`` below the second, else ``values[2]``."""
    first, second = limits
    return (F.when(position < F.lit(first), values[0])
            .when(position < F.lit(second), values[1])
            .otherwise(values[2]))


def permission_labels(position: Column, limits: tuple[int, int] = BAND_LIMITS) -> tuple[Column, Column]:
    """(required role, anonymize): reader in the clear, reader anonymized, then admin."""
    role = band(position, limits, (F.lit("leitor"), F.lit("leitor"), F.lit("admin")))
    anonymize = band(position, limits, (F.lit("nao"), F.lit("sim"), F.lit("nao")))
    return role, anonymize


def collection_labels(position: Column, limits: tuple[int, int] = BAND_LIMITS) -> tuple[Column, Column]:
    """(collection date, collection instant) by the same bands as permissions."""
    dates = tuple(F.lit(d) for d, _ in COLLECTION_BANDS)
    instants = tuple(F.lit(t).cast("timestamp") for _, t in COLLECTION_BANDS)
    return band(position, limits, dates), band(position, limits, instants)


def add_labels(positioned: DataFrame, status_tail: int = STATUS_TAIL, licence_tail: int = LICENCE_TAIL,
               limits: tuple[int, int] = BAND_LIMITS) -> DataFrame:
    """Add status, licence_type, required_role, anonymize, collection_date and collection_ts."""
    pos, n = F.col("position"), F.col("n")
    role, anonymize = permission_labels(pos, limits)
    collection_date, collection_ts = collection_labels(pos, limits)
    return positioned.withColumns({
        "status": status_label(pos, n, status_tail),
        "licence_type": licence_label(pos, n, licence_tail),
        "required_role": role,
        "anonymize": anonymize,
        "collection_date": collection_date,
        "collection_ts": collection_ts,
    })
