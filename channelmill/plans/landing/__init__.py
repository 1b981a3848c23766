"""Write, read and inspect the JSON Lines files in the landing zone."""
