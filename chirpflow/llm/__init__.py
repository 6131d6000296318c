"""Training-data preparation at corpus scale: sharding, filtering, cleaning and packing documents."""
