"""End-to-end jobs that take paths and settings, validate their inputs and write their outputs."""
