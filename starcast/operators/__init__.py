"""Generic DataFrame operators with no review- or weather-specific logic."""
