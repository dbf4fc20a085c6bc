"""sources of urbanpulse."""
