"""Reading, cleaning and writing the project's tables."""
