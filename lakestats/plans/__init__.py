"""Composed batch jobs: landing to bronze to silver to gold, and the feeder."""
