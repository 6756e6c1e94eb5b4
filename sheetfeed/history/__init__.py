"""Historical analysis of the archive, covering changes that a full reload overwrites."""
