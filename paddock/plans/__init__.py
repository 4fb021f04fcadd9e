"""The library's jobs: loads, presentation tables, reports and analyses."""
