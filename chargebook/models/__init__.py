"""Models trained on the tidy table to impute values hospitals omit and to summarise pricing."""
