-- The nodes of the fine network.
SELECT * EXCLUDE cell_size FROM $grid_pyramid WHERE cell_size = 0.25
