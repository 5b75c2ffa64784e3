"""Statistical models of the readings. All except clustering fit in one aggregation and score via column expressions."""
