"""End-to-end jobs built from the readers and operators."""
