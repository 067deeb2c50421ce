"""Text tokenization, token ID storage and sequence packing."""
