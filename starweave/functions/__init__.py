"""Column expressions and small executor-side helpers. Nothing here triggers a Spark job."""
