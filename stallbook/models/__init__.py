"""Statistical sales models, all fitted with aggregations and applied with joins."""
