"""streaming of urbanpulse."""
