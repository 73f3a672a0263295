"""End-to-end jobs: the cleaning job and the reports built on its output."""
