"""Table-level operators over the activity log and the feature table."""
