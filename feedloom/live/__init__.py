"""Run the two window aggregation jobs as one supervised, long-running service."""
