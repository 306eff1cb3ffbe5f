"""Multi-step jobs that write their results: load, validate, clean and post sales."""
