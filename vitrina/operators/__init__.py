"""Reusable DataFrame operators: data-quality rules, partition routing and layout,
distributed sequence numbers and size-checked broadcasts."""
