"""Plans: the study composed from a folder of landed tables."""
