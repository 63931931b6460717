"""Training, evaluating and applying models with Spark ML."""
