"""Restartable streaming jobs that update tables incrementally as files arrive."""
