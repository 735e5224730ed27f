"""Table loads for the operational layer and star schema, and the jobs that run them."""
