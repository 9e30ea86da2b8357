"""Rule-based predictors, random forests and small neural networks, all running on Spark."""
