"""Output sinks. Each one stays consistent if a job is interrupted or rerun."""
