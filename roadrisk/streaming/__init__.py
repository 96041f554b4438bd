"""Structured Streaming jobs: the geofence job with its sinks, and the
dashboards fed from it."""
