"""operators of urbanpulse."""
