"""Distributed connected components for graphs too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volute.operators.lookups import prepare_join_side
from volute.sources.folders import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component, given edges ``(a, b)``.

    Alternates large-star and small-star steps until every component is a star, which takes a logarithmic number of
    iterations even for a chain (Kiveris et al., SoCC 2014). Neighbours are only aggregated to their minimum, so the
    edges of a high-degree node are never collected in one task. Each iteration is materialized, so losing an executor
    costs at most one iteration.
    """
    links = materialize(
        edges.filter("a != b").selectExpr(
            "greatest(a, b) AS node", "least(a, b) AS root"
        )
    )
    while True:
        # A root with a smaller neighbour, or a node with two smaller neighbours, is not yet part of a star.
        unconverged = prepare_join_side(
            links.selectExpr("stack(2, node, root, root, root) AS (centre, lower)")
            .groupBy("centre")
            .agg(F.min("lower").alias("least"), F.max("lower").alias("greatest"))
            .filter("least < greatest")
            .selectExpr("centre AS root", "least")
        )
        if unconverged.isEmpty():
            return links.distinct()
        large_star = links.join(unconverged, "root", "left").selectExpr(
            "node", "coalesce(least, root) AS root"
        )
        root_bounds = large_star.groupBy("node").agg(
            F.min("root").alias("least"), F.max("root").alias("greatest")
        )
        links = materialize(
            large_star.join(
                prepare_join_side(root_bounds.filter("least < greatest")),
                "node",
                "left",
            )
            .selectExpr(
                "if(root > least, root, node) AS node", "coalesce(least, root) AS root"
            )
            .distinct()
        )
