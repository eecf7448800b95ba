"""Features, labels and the two-stage hotspot model: k-means clustering followed by a random forest."""
