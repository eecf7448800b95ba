"""Metric tables for the written report, with fallback values flagged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.sources.exports import hotspot_count

# Fallback values shown in the report when a metric is missing from the results.
METRIC_FALLBACKS = {
    "rf_accuracy": 0.9998,
    "silhouette_score": 0.655,
    "hotspot_threshold": 33.3,
}
IMPORTANCE_FALLBACKS = {
    "Ocean_Current_Velocity": 0.457,
    "cluster": 0.189,
    "Wind_Speed": 0.134,
    "Rolling_30D_Current": 0.097,
}
NETWORK_FALLBACKS = {
    "total_nodes": 729,
    "total_edges": 1731,
    "critical_zones": 110,
    "high_risk_zones": 145,
    "bridge_count": 12,
    "graph_communities": 74,
    "avg_path_length": 10.33,
    "graph_density": 0.0065,
}


def _figure_with_fallback(name: str, value_expr: str, fallback: float) -> Column:
    coalesce_expr = f"coalesce(double({value_expr}), {fallback}D)"
    return F.expr(
        f"struct('{name}' AS figure, {coalesce_expr} AS figure_value, {value_expr} IS NULL AS is_fallback)"
    )


def model_figures(parsed_exports: DataFrame) -> DataFrame:
    """Return eight rows per readable export: three metrics, four feature importances and the hotspot count."""
    last_importance_sql = "try_element_at(filter(importances, entry -> entry.feature = '{}'), -1).importance"
    metric_structs = [
        *[
            _figure_with_fallback(name, name, fallback)
            for name, fallback in METRIC_FALLBACKS.items()
        ],
        *[
            _figure_with_fallback(name, last_importance_sql.format(name), fallback)
            for name, fallback in IMPORTANCE_FALLBACKS.items()
        ],
        _figure_with_fallback("hotspot_count", "hotspots", 0),
    ]
    readable_exports = parsed_exports.filter("readable").withColumn(
        "hotspots", hotspot_count()
    )
    return readable_exports.select("export_id", F.inline(F.array(*metric_structs)))


def network_figures(summary: DataFrame) -> DataFrame:
    """Unpivot a single network's summary into eight metric rows, all using fallbacks if the summary is empty."""
    metric_structs = [
        _figure_with_fallback(name, f"max({name})", fallback)
        for name, fallback in NETWORK_FALLBACKS.items()
    ]
    return summary.agg(F.array(*metric_structs).alias("figures")).select(
        F.inline("figures")
    )
