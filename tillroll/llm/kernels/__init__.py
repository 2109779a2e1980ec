"""Array arithmetic that tasks apply to their Arrow batches."""
