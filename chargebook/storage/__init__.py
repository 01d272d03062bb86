"""Output storage. Writes are append-only, so a failed run cannot corrupt earlier output."""
