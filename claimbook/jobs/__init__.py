"""Schedulable jobs. Each reads its inputs from a store and publishes one release to it."""
