"""Set-oriented operators on the catalogue table."""
