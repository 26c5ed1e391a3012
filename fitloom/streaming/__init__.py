"""Streaming jobs whose results are independent of arrival order, micro-batch boundaries and restarts."""
