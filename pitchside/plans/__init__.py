"""End-to-end jobs: loads, refreshes and table maintenance built from the operators."""
