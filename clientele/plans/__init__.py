"""End-to-end jobs: chains of operators that read tables and write tables."""
