"""End-to-end batch jobs: each takes paths and settings, writes its files and returns a report."""
