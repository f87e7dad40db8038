"""Purchase models trained with Spark ML on flattened offers and seat sales."""
