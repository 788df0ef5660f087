"""Training-data operators: language, quality, duplicates, secrets, packing, sharding, search."""
