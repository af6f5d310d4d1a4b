"""End-to-end batch jobs that a scheduler calls with inputs and a destination."""
