"""The pollution network and its graph metrics. Nodes are grid cells, and edges connect nearby cells.

Points are aggregated to cells first, so downstream work scales with the grid size rather than the input size. Every
table has a ``network`` column, so the same jobs can process many independent networks (one per month or export).
"""
