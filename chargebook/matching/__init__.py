"""Entity resolution for hospitals, payers, codes, items and price lists."""
