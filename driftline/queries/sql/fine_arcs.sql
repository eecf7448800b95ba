-- The arcs of the fine network.
SELECT * EXCLUDE cell_size FROM $cell_arcs WHERE cell_size = 0.25
