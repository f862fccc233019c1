"""layercake: a bronze, silver and gold sales warehouse built from Spark DataFrame jobs."""
