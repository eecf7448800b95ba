SELECT printf('%.1f_%.1f', lat, lon) AS node_id, * EXCLUDE cell_size FROM $grid_pyramid WHERE cell_size = 5
