"""Column expressions shared by all jobs. Nothing here triggers a Spark job."""
