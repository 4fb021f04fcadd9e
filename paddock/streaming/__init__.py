"""Structured Streaming jobs: live loads and boards kept current as data arrives."""
