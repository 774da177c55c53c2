"""End-to-end jobs. Each reads its input, composes operators and models, and writes to an output directory."""
