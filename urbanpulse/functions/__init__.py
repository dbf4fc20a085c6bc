"""functions of urbanpulse."""
