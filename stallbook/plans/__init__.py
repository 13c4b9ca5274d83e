"""Jobs that validate and load the feeds, then build the product dimension and weekly fact table."""
