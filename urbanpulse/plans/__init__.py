"""plans of urbanpulse."""
