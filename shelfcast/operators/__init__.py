"""DataFrame -> DataFrame building blocks of the restocking jobs."""
