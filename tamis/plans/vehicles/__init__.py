"""Vehicle emissions: load, clean and score the catalogue, then compare energy types and brands."""
