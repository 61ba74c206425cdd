"""DataFrame -> DataFrame building blocks of the trip jobs."""
