"""End-to-end batch jobs that read their inputs, transform them and write to the data lake."""
