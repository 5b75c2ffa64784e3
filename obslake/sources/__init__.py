"""Data sources and sinks: lake storage, the weather provider and scratch space."""
