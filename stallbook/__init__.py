"""Load partitioned CSV deliveries of marketplace sales into keyed tables and report on them."""

__version__ = "0.2.0"
