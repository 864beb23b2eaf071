"""End-to-end batch jobs: each reads an input directory, writes to an output directory and returns a summary."""
