"""Models that estimate weather effects and make predictions from weather features."""
