"""What a registry update changes in the published graph.

Only parts that an update can reach are built, once from the old registry and
once from the new one, and compared:

* station members and their places, and equipment periods, which come from the
  registry alone;
* observations of stations whose registry rows differ;
* observations of other stations whose labels change, because rows that came or
  went shift the positions at which labels change.  These are found by comparing
  the rows at these positions, not by numbering the fact.

Members of dates, times and files come from the lake, so they stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcube.operators import dimensions as dims
from starcube.operators import fact as fact_ops
from starcube.operators import positions as P
from starcube.operators import triples
from starcube.operators.registry import changed_stations
from starcube.plans.warehouse import Warehouse
from starcube.session import materialize


def _registry_graph(registry: DataFrame) -> DataFrame:
    return triples.graph_union([triples.provider_member_triples(dims.provider_dimension(registry)),
                                triples.one_level_member_triples({"dim_configuration": dims.configuration_dimension(registry)})])


def _observations(pairs: DataFrame, place: tuple[Column, Column]) -> DataFrame:
    labelled = P.add_labels(pairs.withColumns({"position": place[0], "n": place[1]}))
    return triples.observation_triples(fact_ops.numbered_fact(labelled))


def _labels(place: tuple[Column, Column]) -> list[Column]:
    return [P.status_label(*place), P.licence_label(*place), *P.permission_labels(place[0])]


def graph_changes(warehouse: Warehouse, registry: DataFrame) -> DataFrame:
    """The triples to 'delete' from and to 'add' to the warehouse's graph when ``registry`` takes the place of its own.

    ``change`` comes first, then the columns of a graph.  Registries with the same
    rows, in any order, give none.
    """
    old, order = warehouse.pairs, fact_ops.FACT_ORDER + fact_ops.TIE_ORDER
    changed = materialize(changed_stations(warehouse.registry, registry).select("station").dropna().distinct(), "changed-stations")
    same = old.join(changed, "station", "left_anti").select(old.columns)
    rebuilt = fact_ops.stored_pairs(warehouse.lake.join(changed, "station", "left_semi"), registry.join(changed, "station", "left_semi"))
    before = P.band_starts(old, order, P.label_starts)
    after = P.band_starts(same.unionByName(rebuilt), order, P.label_starts)

    differ = ~F.struct(*_labels(before)).eqNullSafe(F.struct(*_labels(after)))
    relabelled = materialize(same.filter(differ).select("filename").distinct(), "relabelled-files")
    shifted = same.join(relabelled, "filename", "left_semi").select(old.columns)
    was = old.join(changed, "station", "left_semi").select(old.columns).unionByName(shifted)
    graphs = [triples.graph_union([_registry_graph(r), _observations(pairs, place)], distinct=False).withColumn("change", F.lit(change))
              for change, r, pairs, place in (("delete", warehouse.registry, was, before), ("add", registry, rebuilt.unionByName(shifted), after))]
    # Triples of one subject travel side by side, where their long IRIs compress well.
    sides = (graphs[0].unionByName(graphs[1]).repartition("subject").groupBy(*triples.TRIPLE_COLUMNS)
             .agg(F.bool_or(F.col("change") == "delete").alias("was"), F.bool_or(F.col("change") == "add").alias("is")))
    return sides.filter(F.col("was") != F.col("is")).select(F.when(F.col("was"), "delete").otherwise("add").alias("change"), *triples.TRIPLE_COLUMNS)
