"""Sources: the catalogue with its declared schema, cutout image files, labels and mapping."""
