"""Column expressions for parsing and normalising values in hospital price files."""
