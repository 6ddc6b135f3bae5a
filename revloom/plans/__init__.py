"""End-to-end batch jobs that take locations and parameters, and read from and write to storage."""
