"""Streaming jobs that update saved results as files arrive and resume from their checkpoints after a restart."""
