"""Jobs over an input location holding the feed tables; each returns a DataFrame."""
