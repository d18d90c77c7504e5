"""End-to-end jobs: each takes its inputs and an output directory, and returns the tables it wrote."""
