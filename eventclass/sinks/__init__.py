"""Table sinks with exactly-once writes, so jobs can be safely stopped and retried."""
