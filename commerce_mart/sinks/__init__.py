"""Writers for tables, run records and the warehouse. All writes are idempotent."""
