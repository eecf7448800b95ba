"""Connected components of arbitrary graphs, using randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftline.operators.lookup import LookupTable
from driftline.runtime import checkpoint_dataframe


def relabel(df: DataFrame, id_col: str, labels: LookupTable) -> DataFrame:
    """Remap ``id_col`` using a lookup table from ``old`` to ``new``. Unmapped ids are left unchanged."""
    joined = labels.join(
        df.selectExpr(f"{id_col} AS old", "struct(*) AS row"), ["old"], "left"
    )
    columns = (
        f"coalesce(new, old) AS {id_col}" if name == id_col else f"row.{name}"
        for name in df.columns
    )
    return joined.selectExpr(*columns)


def compose_label_mappings(mappings: Sequence[LookupTable]) -> LookupTable:
    """Compose successively smaller label mappings into one, joining backwards from the smallest."""
    labels = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        labels = LookupTable(relabel(mapping.table, "new", labels), mapping.max_rows)
    return labels


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``id`` that appears as an edge's ``src`` or ``dst``, ignoring self-loops.

    Each component is labelled deterministically with the id of one of its members. Each iteration maps every node to
    the minimum of its neighbourhood under a new pseudo-random ordering. This shrinks any graph by a constant factor,
    so both chains and stars converge in a logarithmic number of progressively cheaper iterations.
    """
    bidirectional_expr = (
        "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))"
    )
    arcs = checkpoint_dataframe(
        edges.filter("src != dst").selectExpr(bidirectional_expr)
    )
    mappings: list[LookupTable] = []
    while (arc_count := arcs.count()) or not mappings:
        seed = len(mappings)
        min_endpoint = f"if(xxhash64({seed}, dst) < xxhash64({seed}, src), dst, src)"
        new_label = F.expr(
            f"min_by({min_endpoint}, xxhash64({seed}, {min_endpoint})) AS new"
        )
        mappings.append(
            LookupTable(
                checkpoint_dataframe(
                    arcs.groupBy(F.col("src").alias("old")).agg(new_label)
                ),
                arc_count,
            )
        )
        contracted = relabel(relabel(arcs, "src", mappings[-1]), "dst", mappings[-1])
        arcs = checkpoint_dataframe(contracted.filter("src != dst").distinct())
    return checkpoint_dataframe(
        compose_label_mappings(mappings).table.selectExpr(
            "old AS id", "new AS component"
        )
    )
