"""Models learned with Spark ML from the store's history."""
