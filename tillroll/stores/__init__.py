"""State persisted across runs and batches: completed stages, append logs and upserted tables."""
