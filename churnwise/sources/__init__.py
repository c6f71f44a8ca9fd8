"""Reading and writing the activity log, stored tables and models."""
