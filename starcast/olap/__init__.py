"""Reports and analyses that relate ratings and visits to the weather."""
