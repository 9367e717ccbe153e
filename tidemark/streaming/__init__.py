"""Running streams with checkpoints, and stateful stream forms of keyed operators."""
