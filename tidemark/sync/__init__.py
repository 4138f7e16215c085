"""Load operations, from a single table write to a full sync run across all sources."""
