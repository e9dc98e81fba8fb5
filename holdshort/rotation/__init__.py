"""Aircraft rotations (daily sequences of legs) and delay propagation between legs."""
