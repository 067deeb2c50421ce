"""End-to-end jobs that read the inputs and publish datasets under an output root."""
