"""End-to-end batch jobs. Each takes a lake and the run dates to process, and is idempotent."""
