"""Snapshot loading and carpool analytics on Spark."""
