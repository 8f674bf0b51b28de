"""Multi-step jobs that write their results: loads, reports, training, scoring."""
