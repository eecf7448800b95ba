SELECT * EXCLUDE cell_size FROM $cell_links WHERE cell_size = 0.25
