"""End-to-end batch jobs that compose the operators and write to an output folder."""
