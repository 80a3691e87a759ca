"""Statistical models of engines and driving, trained and scored on Spark."""
